"""SentencePiece ids of texts, and texts of ids, with a table of distinct chunks.

SentencePiece writes a space as a marker and cuts the text into pieces. If no piece of a model holds a marker after another
character, pieces never reach from one run of markers with its word into the next. Each task then segments
every distinct one of these chunks once and puts its ids back wherever the chunk stands, without a shuffle.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talad.llm.arrow_text import text_slices
from talad.llm.vocabulary import broadcast_file

MARKER = "▁"
CHUNK = re.compile(f"{MARKER}+[^{MARKER}]*")
#: A task starts a new table when the old one holds more chunks, so its memory does not grow with the corpus.
TABLE_CHUNKS = 1_000_000


class PieceEncoder:
    """The ids that the sentencepiece library gives a text under `model`, the bytes of a model file.

    Raises ValueError if the model cannot be applied chunk by chunk: it must write each space as a marker, put one before
    the text, change nothing else, know the marker as a piece, and have no piece that goes on after a word into the next
    marker.
    """

    def __init__(self, model: bytes, most_chunks: int = TABLE_CHUNKS):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = self.processor.id_to_piece(list(range(self.processor.get_piece_size())))
        sample = "".join(self.processor.encode("  a  ﬁ  ", out_type=str))
        crossing = any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        if sample != "▁▁▁a▁▁ﬁ▁▁" or MARKER not in pieces or crossing:
            raise ValueError("the model cannot be applied chunk by chunk")
        #: The library puts a marker before what it gets, so it gets chunks without their first one, and never a marker alone.
        self.single = {MARKER: array("I", [pieces.index(MARKER)]).tobytes()}
        self.table = dict(self.single)
        self.most_chunks = most_chunks

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        chunks = CHUNK.findall(MARKER + text.replace(" ", MARKER))
        if len(self.table) > self.most_chunks:
            self.table = dict(self.single)
        new = list(set(chunks).difference(self.table))
        for chunk, ids in zip(new, self.processor.encode([c[1:] for c in new], num_threads=1), strict=True):
            self.table[chunk] = array("I", ids).tobytes()
        return b"".join(map(self.table.__getitem__, chunks))


def encode_pieces(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, followed by the model's end id: doc_id, ids.

    The model file is read where the job starts and travels with the tasks. A null or empty text is the end id alone;
    repeated rows, null ids and an empty table stay as they are; other columns are ignored.
    """
    model = broadcast_file(docs.sparkSession, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        end = array("I", [encoder.processor.eos_id()]).tobytes()
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = [encoder.encode(text or "") + end for text in part.column("text").to_pylist()]
                yield pa.record_batch([part.column("doc_id"), id_lists(ids)], names=["doc_id", "ids"])

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add the text that the library decodes from `ids` to rows of doc_id and ids; null ids give an empty text."""
    model = broadcast_file(encoded.sparkSession, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            texts = [processor.decode(ids.as_py() or []) or "" for ids in batch.column("ids")]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def id_lists(rows: list[bytes]) -> pa.ListArray:
    """A column of id lists from their bytes."""
    offsets = array("i", [0])
    for row in rows:
        offsets.append(offsets[-1] + len(row) // 4)
    values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(rows))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

