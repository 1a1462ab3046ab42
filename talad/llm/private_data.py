"""Personal data in texts: fixed formats, and identifiers found by the words around them.

Matches of the fixed formats are the seeds. The words next to seeds become patterns; a pattern is trusted by
the share of known identifiers in what occurs beside it, and an identifier by the share of its occurrences that
trusted patterns surround. Both are scored in turn, and trusted identifiers that no format covers are reported too. Only column functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talad.llm.columns import with_value
from talad.llm.durable import durable

#: Leftmost matches that do not overlap. A run of characters is tried once, at its start or where the last match ended.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(FORMATS)
#: A character that the format cannot do without, so that most texts are never searched.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
#: A word with a digit or an at sign, which may be an identifier.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: Part of a phone number that is as long as this is a number by itself; shorter parts also stand for years and amounts.
LOCAL_DIGITS = 7
SPAN = "array<struct<kind:string,start:int,end:int>>"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits fits."""

    def value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    places = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(places, F.lit(0), lambda total, x: total + x) % 10 == 0


def _accepted(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        # Leading zeros do not count towards a part's size.
        short = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
        return F.forall(short, lambda part: (F.length(part) <= 3) & (part.try_cast("int") <= 255))
    if kind == "card":
        return F.length(digits).between(13, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _located(text: Column, pattern: str) -> Column:
    """Every match with its place in code points: the gaps before it and the matches before it, added up."""
    empty = F.expr("cast(array() as array<struct<text:string,start:int,end:int>>)")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(state: Column, item: Column) -> Column:
        begin = state["at"] + item["gap"]
        end = begin + F.length(item["text"])
        span = F.struct(item["text"].alias("text"), begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def places(found: Column) -> Column:
        gaps = F.transform(F.slice(F.split(text, pattern, -1), 1, F.size(found)), F.length)
        pairs = F.zip_with(found, gaps, lambda m, g: F.struct(m.alias("text"), g.alias("gap")))
        return F.when(F.size(found) > 0, F.aggregate(pairs, start, add)["spans"]).otherwise(empty)

    return with_value(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), places)


def format_spans(text: Column) -> Column:
    """Spans (kind, start, end) of all formats, by kind as listed, then by start; null text has none."""

    def of(kind: str) -> Column:
        kept = F.filter(_located(text, FORMATS[kind]), lambda s: _accepted(kind, s["text"]))
        spans = F.transform(kept, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"])).cast(SPAN)
        may = F.contains(text, F.lit(NEEDS[kind])) if NEEDS[kind] else text.rlike("[0-9]")
        return F.when(may, spans).otherwise(F.array().cast(SPAN))

    return F.concat(*[of(kind) for kind in KINDS])


def _word(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"^[^\p{L}\p{N}=:#]+|[^\p{L}\p{N}=:#]+$", ""))


def identifier_contexts(found: DataFrame) -> DataFrame:
    """Each word that may be an identifier, with the words around it and the format it is known by, if any.

    Takes key, text and base (spans by format).
    """
    flat = F.translate("text", "\t\n\x0b\x0c\r", "     ")
    words = found.where(F.col("text").rlike("[0-9@]")).withColumn("text", flat)
    spans = _located(F.col("text"), CANDIDATE)
    each = words.select("key", "text", "base", F.explode(spans).alias("s"))
    before = F.substring_index(F.rtrim(F.expr("substring(text, greatest(s.start - 80, 0) + 1, least(s.start, 80))")), " ", -1)
    after = F.substring_index(F.ltrim(F.expr("substring(text, s.end + 1, 80)")), " ", 1)
    known = F.filter("base", lambda b: (b["start"] < F.col("s.end")) & (b["end"] > F.col("s.start")))
    return each.select(
        "key",
        F.col("s.start").alias("start"),
        F.col("s.end").alias("end"),
        F.xxhash64("s.text").alias("instance"),
        F.array(F.concat(F.lit("<"), _word(before)), F.concat(F.lit(">"), _word(after))).alias("patterns"),
        F.get(known, F.lit(0))["kind"].alias("kind"),
        (F.contains("s.text", F.lit("@")) | (F.length(F.regexp_replace("s.text", "[^0-9]", "")) >= LOCAL_DIGITS)).alias("telling"),
    )


def discover(contexts: DataFrame, rounds: int = 3, trust: float = 0.8, support: int = 5) -> DataFrame:
    """Identifiers without a known format that trusted patterns surround: key, kind, start, end.

    A pattern's share in a kind is how much of what occurs beside it is known to be of that kind. It is trusted from a
    share of `trust` on, with `support` different known identifiers. An identifier is of a kind if trusted patterns
    vouch for at least half of its occurrences outside the formats. New ones count as known in the next round. All
    shares are of occurrences, so they stay the same when a corpus grows by more of the same texts.
    """
    free = contexts.where("kind is null").groupBy("instance").agg(F.count("*").alias("free"))
    links = contexts.select("instance", "kind", F.explode("patterns").alias("pattern")).where("length(pattern) > 1")
    links = links.groupBy("instance", "pattern").agg(F.count("*").alias("n"), F.count("kind").alias("sure"), F.min("kind").alias("kind"))
    links = durable(links.join(free, "instance", "left"))
    known = durable(contexts.where("kind is not null and telling").groupBy("instance").agg(F.min("kind").alias("found")))
    for _ in range(rounds):
        hits = F.when(F.col("found").isNotNull(), F.col("n")).otherwise(F.col("sure"))
        each = links.join(known, "instance", "left").select("pattern", "n", hits.alias("hits"), F.coalesce("found", "kind").alias("kind"))
        of = [F.struct(F.sum(F.when(F.col("kind") == k, F.col("hits")).otherwise(0)).alias("n"), F.count_if(F.col("kind") == k).alias("different"), F.lit(k).alias("kind")) for k in KINDS]
        counts = each.groupBy("pattern").agg(F.sum("n").alias("all"), F.greatest(*of).alias("best"))
        share = F.col("best.n") / (F.col("all") + 1)
        trusted = counts.where((F.col("best.different") >= support) & (share >= trust)).select("pattern", F.col("best.kind").alias("kind"), share.alias("share"))
        vouched = F.col("share") * (F.col("n") - F.col("sure")) / F.col("free")
        before, after = (F.sum(F.when(F.col("pattern").startswith(side), vouched).otherwise(0)) for side in "<>")
        scored = links.where("n > sure").drop("kind").join(known, "instance", "left_anti").join(trusted, "pattern")
        scored = scored.groupBy("instance", "kind").agg(((1 - before) * (1 - after)).alias("doubt")).where("doubt <= 0.5")
        new = scored.groupBy("instance").agg(F.min_by("kind", F.struct("doubt", "kind")).alias("found"))
        known = durable(known.union(new))
    return contexts.where("kind is null").join(known, "instance").select("key", F.col("found").alias("kind"), "start", "end")


def find_private_data(docs: DataFrame, text_column: str = "text", rounds: int = 3) -> DataFrame:
    """Add `base_spans` and `spans`: personal data by format, and with identifiers found by context.

    A span is (kind, start, end) in code points, end exclusive, sorted by kind in the order of `KINDS`, then by start.
    All rows and other columns are kept; a null or empty text has no spans; repeated rows get the same spans.
    """
    key = F.xxhash64(F.col(text_column))
    base = format_spans(F.col(text_column))
    found = docs.select(key.alias("key"), F.col(text_column).alias("text"), F.coalesce(base, F.array().cast(SPAN)).alias("base"))
    contexts = durable(identifier_contexts(found))
    place = reduce(lambda a, k: F.when(F.col("kind") == k, KINDS.index(k)).otherwise(a), KINDS, F.lit(len(KINDS)))
    more = discover(contexts, rounds).distinct().groupBy(F.col("key").alias("_key"))
    more = more.agg(F.collect_list(F.struct(place.alias("order"), "start", "end", "kind")).alias("_more"))
    located = docs.withColumn("_key", key).withColumn("base_spans", F.coalesce(base, F.array().cast(SPAN)))
    order = F.create_map(*[x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))])
    both = F.concat(
        F.transform("base_spans", lambda s: F.struct(order[s["kind"]].alias("order"), s["start"], s["end"], s["kind"])),
        F.coalesce("_more", F.expr("cast(array() as array<struct<order:int,start:int,end:int,kind:string>>)")),
    )
    spans = F.transform(F.array_sort(both), lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(SPAN)
    return located.join(more, "_key", "left").withColumn("spans", spans).drop("_key", "_more")


def redact(docs: DataFrame, text_column: str = "text", spans_column: str = "spans") -> DataFrame:
    """Replace every span of the text by its kind in angle brackets; overlapping spans become one."""
    text = F.col(text_column)
    ordered = F.array_sort(F.transform(spans_column, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        new = F.concat(state["done"], gap, F.lit("<"), s["kind"], F.lit(">"))
        fresh = s["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(fresh, new).otherwise(state["done"]).alias("done"))

    def finish(state: Column) -> Column:
        return F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))

    return docs.withColumn(text_column, F.when(F.size(spans_column) > 0, F.aggregate(ordered, start, cut, finish)).otherwise(text))
