import os
import random
from array import array
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from talad.llm import jobs, packing, sentence_pieces, tokenizer_alignment

#: Made-up texts: parts that tokenizers treat in their own ways, in any order.
PARTS = ["a", "the", "ing", " ", " ", "\n", "\t", "\r", "\xa0", "\x85", "é", "漢", "😀", "\0", "'s", "12", "<s>", "</s>", "<0x0A>", "<|endoftext|>", "▁"]
TEXTS = ["".join(random.Random(i).choices(PARTS, k=i % 23)) for i in range(2000)]
ODD = [(-1, None), (-2, ""), (-3, " "), (-4, "x" * 70_000), (-5, "one two " * 9000), (None, "no id"), (0, "a copy"), (0, "a copy")]


@pytest.fixture(scope="module")
def files():
    return jobs.vocabulary_file(), jobs.vocabulary_file(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def pieces(files):
    return SentencePieceProcessor(model_file=files[1])


@pytest.fixture(scope="module")
def byte_bpe():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_pieces_and_decoded_texts_equal_the_library(rows, files, pieces):
    docs = ODD + list(enumerate(TEXTS, 1))
    found = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(rows(docs), files[1]), files[1]).collect()
    want = [(i, [*pieces.encode(t or ""), pieces.eos_id()]) for i, t in docs]
    assert sorted(map(repr, ((r["doc_id"], r["ids"]) for r in found))) == sorted(map(repr, want))
    assert all(r["text"] == pieces.decode(r["ids"]) for r in found)


def test_a_full_table_of_chunks_starts_again(files, pieces):
    with open(files[1], "rb") as file:
        encoder = sentence_pieces.PieceEncoder(file.read(), most_chunks=3)
    assert all(list(array("I", encoder.encode(t))) == pieces.encode(t) for t in TEXTS)


@pytest.mark.parametrize("special", [None, jobs.SPECIAL_TOKENS])
def test_word_encoder_equals_the_library(files, byte_bpe, special):
    with open(files[0], "rb") as file:
        encoder = packing.WordEncoder(file.read(), special)
    byte_bpe.encode_special_tokens = special is None
    want = byte_bpe.encode_batch(TEXTS, add_special_tokens=False)
    byte_bpe.encode_special_tokens = True
    assert all(np.frombuffer(encoder.encode(t), "<u4").tolist() == w.ids for t, w in zip(TEXTS, want, strict=True))


def test_merge_pieces_find_all_common_ends():
    for seed in range(300):
        pick = random.Random(seed)
        a, b = (np.array(sorted(pick.sample(range(60), pick.randint(0, 40))), np.int64) for _ in range(2))
        for work in (1, 2, 7, 1000):
            cuts = tokenizer_alignment.merge_cuts(a, b, work)
            assert all(np.diff(sum(cuts))[:-1] == work)
            in_a, in_b = tokenizer_alignment.common_ends(a, b, work)
            assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def plain_alignment(text, byte_bpe, pieces):
    """Groups and links found offset by offset."""
    spelled = f" {text}"
    a = byte_bpe.encode(spelled, add_special_tokens=False)
    sizes = [(i, len(token)) for i, token in zip(a.ids, a.tokens, strict=True)]
    tokens = [(i, p) for i, p in ((i, pieces.id_to_piece(i)) for i in pieces.encode(text))]
    surfaces = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i, p in tokens]
    if not text or b"".join(s for _, s in surfaces) != spelled.encode():
        return [], [], "", []
    ends = []
    for parts in (sizes, [(i, len(s)) for i, s in surfaces]):
        at, found = 0, {}
        for i, size in parts:
            at += size
            found[at] = i
        ends.append(found)
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for at, i in side.items() if start < at <= end) for side in ends))
        start = end
    links = [(ends[0][at], ends[1][at]) for at in sorted(set(ends[0]) & set(ends[1]))]
    return a.ids, [i for i, _ in tokens], ";".join(groups), links


def test_alignment_and_counts_equal_a_plain_search(rows, files, byte_bpe, pieces):
    docs = [(i, t) for i, t in ODD if t is None or len(t) < 100] + list(enumerate(TEXTS[:600], 1))
    aligned = tokenizer_alignment.align_tokens(rows(docs), *files)
    found = {(r["doc_id"], r["groups"]): r for r in tokenizer_alignment.count_links(aligned, *files).collect()}
    plain = [(i, *plain_alignment(t or "", byte_bpe, pieces)) for i, t in docs]
    counts = Counter(link for *_, links in plain for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for i, a_ids, b_ids, groups, links in plain:
        row = found[i, groups]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (len(a_ids), len(b_ids), len(links), len(links))
        assert row["count_sum"] == sum(counts[link] for link in links)
        assert row["n_best"] == sum(counts[link] == best[link[1]] for link in links)


def test_long_texts_are_aligned_whole(rows, files, byte_bpe, pieces):
    docs = [(i, t) for i, t in ODD if t and len(t) > 1000]
    found = {r["doc_id"]: r["groups"] for r in tokenizer_alignment.align_tokens(rows(docs), *files).collect()}
    assert found == {i: plain_alignment(t, byte_bpe, pieces)[2] for i, t in docs}


def test_empty_tables(rows, files):
    assert sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(rows([]), files[1]), files[1]).count() == 0
    assert tokenizer_alignment.count_links(tokenizer_alignment.align_tokens(rows([]), *files), *files).count() == 0


def test_pair_codes_cover_suffixes_both_ways():
    a, b = [b"xab", b"b", b""], [b"ab", b"b", b"zb", b"c"]
    codes = tokenizer_alignment.PairCodes(a, b)
    linked = {(i, j) for i, j in product(range(3), range(4)) if a[i] and (a[i].endswith(b[j]) or b[j].endswith(a[i]))}
    assert {(int(k >> 32), int(k & 0xFFFFFFFF)) for k in codes.keys} == linked


def test_sequences_hold_special_tokens_as_one_id(rows, files):
    piece = packing.pack(rows([(1, "a <|endoftext|> b")]).withColumn("start", F.lit("own")), files[0], special=jobs.SPECIAL_TOKENS).first()
    assert piece["doc_tokens"] == 5
