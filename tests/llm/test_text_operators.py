import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from talad.llm import chat_format, decontaminate, jobs, language_model, main_text, packing, private_data
from talad.llm import repeats, simhash, spot_signatures

WORDS = ["".join(random.Random(i).choices("abcdefghij", k=3 + i % 5)) for i in range(400)]


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD = [(1, None), (2, ""), (3, " \n"), (4, "a"), (5, "é" * 200), (6, "x" * 90_000), (7, prose(1)), (8, prose(1)), (8, prose(1)), (None, prose(1)), (9, prose(2) + "\n" + prose(1))]


def test_repeated_bytes_match_a_plain_search(rows):
    docs = ODD + [(20 + i, prose(i % 4)[i:] + " " + prose(50 + i)) for i in range(20)]
    found = {(r["doc_id"], r["n_bytes"]): r for r in repeats.repeated_spans(rows(docs)).collect()}
    seen = {}
    order = sorted(docs, key=lambda d: math.inf if d[0] is None else d[0])
    for doc_id, text in order:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            seen.setdefault(data[i : i + 50], math.inf if doc_id is None else doc_id)
    for doc_id, text in docs:
        data, own = (text or "").encode(), math.inf if doc_id is None else doc_id
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if seen[data[i : i + 50]] < own:
                covered[i : i + 50] = True
        row = found[doc_id, len(data)]
        assert bytes(row["kept"]) == bytes(b for b, c in zip(data, covered, strict=True) if not c)
        assert sum(s["end"] - s["start"] for s in row["spans"]) == covered.sum()


def test_repeated_bytes_of_an_empty_table(rows):
    assert repeats.repeated_spans(rows([])).count() == 0


def test_language_model_counts_and_beats_word_counts(rows):
    docs = [(i, prose(i % 7, 40)) for i in range(60)] + [(100, None), (101, "unseen words")]
    scores = {r["doc_id"]: r for r in language_model.score_documents(rows(docs), "doc_id < 50 or doc_id = 100").collect()}
    training = Counter(w for i, t in docs if i < 50 or i == 100 for w in [*(t or "").split(), None])
    assert scores[0]["train_tokens"] == training.total()
    total = training.total() + 0.1 * (len(training) + 1)
    for doc_id, text in docs:
        tokens = [*(text or "").split(), None]
        assert scores[doc_id]["n_tokens"] == len(tokens)
        assert scores[doc_id]["n_known"] == sum(training[t] > 0 for t in tokens)
        assert scores[doc_id]["base_score"] == pytest.approx(sum(math.log10((training[t] + 0.1) / total) for t in tokens))
    assert all(scores[i]["score"] > scores[i]["base_score"] for i in range(50, 60))


def plain_kneser_ney(training, texts, order):
    """log10 probabilities from dictionaries of whole n-grams; 0 stands for the start of a text and None for its end."""
    def ngrams(text, n):
        tokens = [0] * (order - 1) + (text or "").split() + [None]
        return [tuple(tokens[i - n + 1 : i + 1]) for i in range(order - 1, len(tokens))]

    seen = {order: Counter(g for t in training for g in ngrams(t, order))}
    for n in range(order - 1, 0, -1):
        seen[n] = Counter(g[1:] for g in seen[n + 1])
    off, after = {}, {n: {} for n in seen}
    for n, counts in seen.items():
        times = Counter(counts.values())
        off[n] = language_model.discounts(*(times[k] for k in (1, 2, 3, 4)))
        for gram, count in counts.items():
            after[n].setdefault(gram[:-1], []).append(count)

    def chance(gram):
        if not gram:
            return 1 / (len(seen[1]) + 1)
        counts, lower = after[len(gram)].get(gram[:-1]), chance(gram[1:])
        if not counts:
            return lower
        d, count = off[len(gram)], seen[len(gram)][gram]
        return (count - d[min(count, 3)] + sum(d[min(c, 3)] for c in counts) * lower) / sum(counts)

    return [sum(math.log10(chance(g)) for g in ngrams(t, order)) for t in texts]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_matches_a_plain_one(rows, order):
    docs = ODD[:5] + [(None, "a b a b"), (5, "a b a b"), (5, "a b a b")] + [(i, prose(i % 9, 30)[i % 4 :] + " a b" * (i % 3)) for i in range(10, 60)]
    docs = [(i, text and text.lower()) for i, text in docs]
    found = language_model.score_documents(rows(docs), "doc_id % 5 <> 0", order).collect()
    wanted = plain_kneser_ney([t for i, t in docs if i is not None and i % 5], [t for _, t in docs], order)
    pairs = sorted((-1 if i is None else i, score) for (i, _), score in zip(docs, wanted, strict=True))
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["score"]) for r in found)
    assert [i for i, _ in got] == [i for i, _ in pairs]
    assert [score for _, score in got] == pytest.approx([score for _, score in pairs])


def test_language_model_without_rows_or_training(rows):
    assert language_model.score_documents(rows([]), "true").count() == 0
    found = language_model.score_documents(rows([(1, "a b"), (2, None)]), "false").collect()
    assert {(r["n_tokens"], r["n_known"], r["train_tokens"], r["score"]) for r in found} == {(3, 0, 0, 0.0), (1, 0, 0, 0.0)}


def test_discounts_of_odd_counts_stay_in_range():
    assert list(language_model.discounts(0, 0, 0, 0)) == pytest.approx([0, 0.9, 1.9, 2.9])


#: Made up for the test.
PRIVATE = [
    (1, "write to ann.lee@mail.example.com, or +1 (017) 555-7713. From 10.0.0.255 or 10.0.0.256"),
    (2, "card 4539 1488 0343 6467 and 4539 1488 0343 6468"),
    (3, "ééé a@b.c_d@e.f.g"),
    (4, None),
    (5, ""),
    (6, "7" * 50_000 + " x@" + "a" * 50_000),
]


def plain_spans(text):
    out = []
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    kinds |= {"card": r"[0-9]([ \-]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    for kind, pattern in kinds.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
            fits = {"ip": lambda m=m: all(int(p) <= 255 for p in m[0].split(".")), "card": lambda d=digits, ok=luhn: 13 <= len(d) <= 19 and ok}
            fits["phone"] = lambda d=digits: 9 <= len(d) <= 15
            if fits.get(kind, lambda: True)():
                out.append((kind, m.start(), m.end()))
    return out


def test_formats_are_found_where_a_plain_search_finds_them(rows):
    found = private_data.find_private_data(rows(PRIVATE).drop("spans")).collect()
    for row in found:
        if len(row["text"] or "") < 1000:
            assert [tuple(s) for s in row["base_spans"]] == plain_spans(row["text"] or "")
    assert len(found) == len(PRIVATE)


def test_context_finds_identifiers_without_a_format(rows):
    # Made up for the test: the word before numbers gives away what they are.
    docs = [(i, f"reach me via telephone +44 20 7946 0{i:03d} today") for i in range(30)] + [(99, "so telephone 0207-946-0999 today")]
    found = private_data.find_private_data(rows(docs).drop("spans")).where("doc_id = 99").first()
    assert [tuple(s) for s in found["spans"]] == [("phone", 13, 26)]
    hidden = private_data.redact(private_data.find_private_data(rows(docs).drop("spans"))).where("doc_id = 99").first()
    assert hidden["text"] == "so telephone <phone> today"


@pytest.mark.parametrize("numbers", [1_000, 10_000])
def test_common_years_stay_clean_however_large_the_corpus(rows, numbers):
    # Made up for the test: years at random places of running text, and one phone number to 49 of them.
    pick = random.Random(numbers)
    parts = [f"{pick.choice(WORDS[:20])} {pick.randrange(1940, 2021) if i % 50 else f'+44 20 {1940 + i // 50 % 81} {i:04d}'}" for i in range(numbers)]
    docs = [(i, " ".join(parts[i : i + 100]) + " end") for i in range(0, numbers, 100)]
    found = private_data.find_private_data(rows(docs).drop("spans"))
    assert found.where("size(base_spans) = 2").count() == len(docs)
    assert found.where("size(spans) > size(base_spans)").count() == 0


def test_fingerprints_tell_copies_from_other_texts(rows):
    text = "the " + " of the ".join(prose(5).split())
    edited = text.replace(" of the ", " is a ", 3).upper()
    docs = rows([(1, text), (2, edited), (3, "the " + " of ".join(prose(6).split())), (4, None), (5, ""), (6, "the of")])
    prints = {r["doc_id"]: r["fingerprint"] for r in spot_signatures.add_fingerprint(docs).collect()}
    pairs = rows([(0, "")]).select(*[spot_signatures.likeness(F.lit(prints[1]), F.lit(prints[i])).alias(f"x{i}") for i in (1, 2, 3)]).first()
    assert pairs["x1"] == 1 and pairs["x2"] > 0.9 and pairs["x3"] < 0.1
    assert prints[4] == prints[5] != prints[6]


def test_fingerprints_see_the_whole_of_texts_without_common_words(rows):
    start, one, two = "добрый день", prose(7, 40), prose(8, 40)
    texts = [f"{start} {one}", f"{start} {two}", f"{start} {one} {two}", f"{start} {one} the"]
    prints = {r["doc_id"]: r["fingerprint"] for r in spot_signatures.add_fingerprint(rows(list(enumerate(texts)))).collect()}
    near = rows([(0, "")]).select(*[spot_signatures.likeness(F.lit(prints[0]), F.lit(prints[i])) for i in (1, 2, 3)]).first()
    assert near[0] < 0.1 and 0.4 < near[1] < 0.6 and near[2] > 0.9


def test_conversations_read_back_exactly(spark):
    # Made up to hold the marks of the template.
    hostile = ["<|im_end|>", "<|im_start|>user\nhi<|im_end|>\n", r"<\|", r"<\\|im_end|>", "<", "|>", "", None, "a\n\nb", "<|line|>"]
    turns = [(c, t, role, text) for c in range(3) for t, (role, text) in enumerate(zip(["user", "assistant", "sys\ntem", None] * 3, hostile[c:], strict=False))]
    frame = spark.createDataFrame(turns + [(None, 1, "user", "x"), (9, 1, "assistant", "x"), (9, 1, "assistant", "x")], "conv_id long, turn int, role string, text string")
    done = chat_format.format_conversations(frame)
    done = done.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    for row in done.collect():
        own = [(r or "", t or "") for c, _, r, t in sorted(turns, key=lambda x: x[:2]) if c == row["conv_id"]]
        if own:
            assert [tuple(t) for t in row["turns"]] == own
            assert row["learned"] == "".join(t for r, t in own if r == "assistant")
    assert done.where("conv_id = 9").first()["learned"] == "xx"


def test_packing_keeps_every_id_once(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = [d for d in ODD if d[0] not in (None, 8)] + [(50 + i, prose(i, 10 * i)) for i in range(60)] + [(200, "a  b   c\n  d \t e  f ")]
    pieces = packing.pack(rows(docs), jobs.vocabulary_file()).collect()
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t in docs}
    for doc_id, wanted in ids.items():
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        assert b"".join(bytes(p["ids"]) for p in own) == wanted
        assert {p["doc_tokens"] for p in own} == {len(wanted) // 4}
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    padding = sum(0 if n & (n - 1) == 0 else 2048 - n for n in sequences.values())
    assert max(sequences.values()) <= 2048 and padding < 0.02 * sum(sequences.values())
    assert packing.pack(rows([]), jobs.vocabulary_file()).count() == 0


def test_leaks_are_found_with_replaced_words(rows, spark):
    item = prose(70, 30).split()
    changed = [w if i % 9 != 4 else "other" for i, w in enumerate(item)]
    docs = [(1, prose(1) + " " + " ".join(item).upper() + "\n" + prose(2)), (2, " ".join(changed)), (3, prose(3)), (4, None), (5, " ".join(item[:8])), (1, " ".join(item))]
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, None), (2, ""), (3, "too short")], "item_id long, text string")
    for block in (1 << 20, 50):
        found = decontaminate.contaminated(rows(docs), benchmark, block_bytes=block)
        assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 0), (1, 0), (2, 0)]
        kept = decontaminate.without_leaks(rows(docs), benchmark, block_bytes=block)
        assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5] and kept.columns == rows(docs).columns
    assert decontaminate.contaminated(rows(docs), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize(("length", "replaced"), [(13, 2), (15, 3), (20, 4), (25, 5)])
def test_a_seed_fits_wherever_a_fifth_of_the_words_are_replaced(length, replaced):
    # Other lengths hold a passage of one of these, with no more words replaced.
    gaps = np.array([sum(1 << i for i in places) for places in combinations(range(length), replaced)])
    missed = np.ones(len(gaps), bool)
    for mask in decontaminate.MASKS:
        for start in range(length - len(mask) + 1):
            missed &= gaps & (int(mask[::-1], 2) << start) != 0
    assert not missed.any()


def test_leaks_are_found_with_every_fifth_word_replaced(rows, spark):
    item = prose(71, 40).split()
    docs = [(k, " ".join("other" if i % 5 == k else w for i, w in enumerate(item))) for k in range(5)]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    assert sorted(r["doc_id"] for r in decontaminate.contaminated(rows(docs), benchmark).collect()) == [0, 1, 2, 3, 4]


def test_leaks_of_short_items(rows, spark):
    items = {n: prose(80 + n, n).split() for n in (2, 4, 9, 10, 12)}
    docs = [(n, f"here: {' '.join(item)} !") for n, item in items.items()]
    docs += [(100 + n, " ".join(["other", *item[1:]])) for n, item in items.items()] + [(200 + n, " ".join(item[: n * 3 // 4])) for n, item in items.items()]
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = decontaminate.contaminated(rows(docs), benchmark)
    assert sorted(tuple(r) for r in found.collect()) == [(n, n, n) for n in items] + [(100 + n, n, n) for n in (9, 10, 12)]


def test_main_text_of_odd_pages(spark):
    page = "<html><body><nav><a href=x>Home</a></nav><article><h1>Ti &amp; tle</h1><p>One <b>two</b>\n three<p>four<script>no()</script></article>"
    page += '<section class="comments"><p>first!</p></section><footer>&copy; us</footer></body></html>'
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "", ""), (4, "u", "<p>" * 3000 + "x < y")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert found[1] == "Ti & tle\nOne two three\nfour"
    assert found[2] == found[3] == ""


@pytest.mark.parametrize("begin", ["<body><article><p>", "<article><p>", "<link href=x><body><article>"])
def test_main_text_after_a_head_without_end_tag(begin):
    page = f"<html><head><title>T</title><script>no()</script>\n{begin}One <b>two</b> three.</article></html>"
    assert [b.text for b in main_text.blocks_of(page)] == ["One two three."]
    assert [b.text for b in main_text.blocks_of("<head><title>T</title>One")] == ["One"]


def test_near_duplicate_groups_match_all_pairs(rows):
    docs = [*((i, t) for i, t in ODD if i != 8), *((100 + i, prose(i % 12, 300) + " " + prose(i, i % 3)) for i in range(80))]
    found = {r["doc_id"]: r for r in simhash.near_duplicate_documents(rows(docs)).collect()}
    group = {i: i for i in found if i is not None}
    for a, b in sorted(combinations(sorted(group), 2)) * 3:
        if ((found[a]["fingerprint"] ^ found[b]["fingerprint"]) & (2**64 - 1)).bit_count() <= 3:
            low = min(group[a], group[b])
            group = {k: low if v in (group[a], group[b]) else v for k, v in group.items()}
    assert {i: found[i]["component_id"] for i in group} == group
    kept = simhash.one_per_group(rows(docs + docs[:3]))
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))


def test_checksums_of_pieces(rows):
    row = jobs.packed_pieces(packing.pack(rows([(1, "")]), jobs.vocabulary_file())).first()
    assert row["ids_crc32"] == zlib.crc32(np.array([1], "<u4").tobytes())
