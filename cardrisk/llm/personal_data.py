"""Personal data in whole texts: fixed formats, and identifiers found by their contexts.

Matches of the fixed formats (e-mail, IP address, payment card, phone) are the seeds. The
two words before an identifier are its pattern. Patterns and identifiers form a graph
that is scored in rounds: a pattern under which nearly all identifiers are known, and of
one kind, is trusted, and all others under it become known for the next round. An
identifier is any token with at least four digits. Found ones are marked wherever they
occur; matches of the formats always stay.

Everything is a column expression or a join. Positions count code points from 0, with
the end exclusive. Null and empty texts have no spans. Rows without id get the matches of
the formats only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.session import cut_lineage

#: In the order in which kinds with the same start are listed. A match can begin only
#: where a run of its characters begins, or where the last match ended, and keeps what it
#: has taken, so long runs of one character are read once.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TOKEN = r"(?<![A-Za-z0-9._%+@/-])(?=(?:[A-Za-z._%+@/-]*+[0-9]){4})[A-Za-z0-9._%+@/-]++(?! [0-9(])"
CONTEXT = r"(\S+)\s+(\S+)\s*$"
CONTEXT_LENGTH = 60
BLOCK = 64
ROUNDS = 2
MIN_KNOWN = 3
MIN_SHARE = 0.8
SPANS = "array<struct<start: int, rank: int, end: int, value: string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _sums_before(lengths: Column) -> Column:
    """The sum of the lengths before each place, by way of the sums of whole blocks."""
    blocks = F.sequence(F.lit(0), F.floor(F.size(lengths) / BLOCK).cast("int"))
    sums = F.transform(blocks, lambda b: _total(F.slice(lengths, b * BLOCK + 1, BLOCK)))
    before = _with(sums, lambda s: F.transform(s, lambda _, b: _total(F.slice(s, 1, b))))

    def sum_before(_: Column, i: Column, known: Column) -> Column:
        rest = F.slice(lengths, i - i % BLOCK + 1, i % BLOCK)
        return F.get(known, F.floor(i / BLOCK).cast("int")) + _total(rest)

    return _with(before, lambda known: F.transform(lengths, lambda x, i: sum_before(x, i, known)))


def _matches(text: Column, pattern: str, rank: int) -> Column:
    """All matches from left to right, with their places."""

    def span(value: Column, gap: Column, before: Column) -> Column:
        start = before + F.length(gap)
        names = [start.alias("start"), F.lit(rank).alias("rank")]
        return F.struct(*names, (start + F.length(value)).alias("end"), value.alias("value"))

    def placed(values: Column, gaps: Column) -> Column:
        lengths = F.zip_with(values, gaps, lambda v, gap: F.length(v) + F.length(gap))
        sums = _with(lengths, _sums_before)
        pairs = F.arrays_zip(values.alias("value"), gaps.alias("gap"), sums.alias("before"))
        return F.transform(pairs, lambda x: span(x["value"], x["gap"], x["before"]))

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    found = _with(values, lambda v: _with(F.slice(gaps, 1, F.size(v)), lambda g: placed(v, g)))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def _luhn(digits: Column) -> Column:
    def weight(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (1 + i % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    weights = F.transform(F.split(F.reverse(digits), ""), weight)
    return F.aggregate(weights, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)){3}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def format_spans(text: Column) -> Column:
    """The valid matches of all formats, by start and then by kind."""

    def of_kind(rank: int, kind: str) -> Column:
        return F.filter(_matches(text, FORMATS[kind], rank), lambda m: _valid(kind, m["value"]))

    found = [of_kind(rank, kind) for rank, kind in enumerate(FORMATS)]
    return F.coalesce(F.array_sort(F.concat(*found)), F.array().cast(SPANS))


def _occurrences(docs: DataFrame) -> DataFrame:
    """``doc, start, end, value, rank, pattern`` of matches and of other identifiers,
    whose rank is null. The pattern is null unless two words without digits come before."""
    other = _matches(F.col("text"), TOKEN, -1)
    each = docs.select("doc", "text", F.explode(F.concat("found", other)).alias("m"))
    length = F.least("m.start", F.lit(CONTEXT_LENGTH))
    left = F.lower(F.substring(F.col("text"), F.col("m.start") - length + 1, length))
    words = F.concat_ws(" ", F.regexp_extract(left, CONTEXT, 1), F.regexp_extract(left, CONTEXT, 2))
    each = each.select("doc", "m.start", "m.end", "m.value", F.nullif("m.rank", F.lit(-1)).alias("rank"), words.alias("words"))
    pattern = F.when(F.expr("length(words) > 1 and not words rlike '[0-9]'"), F.col("words"))
    return each.withColumn("pattern", pattern).drop("words")


def _found_by_context(occurrences: DataFrame) -> DataFrame:
    """``value, rank`` of identifiers under trusted patterns."""
    links = occurrences.where("pattern is not null").groupBy("pattern", "value").agg(F.max("rank").alias("seed"))
    links = cut_lineage(links)
    known = links.where("seed is not null").groupBy("value").agg(F.max("seed").alias("rank"))
    kinds = range(len(FORMATS))
    for _ in range(ROUNDS):
        sides = links.join(known, "value", "left").groupBy("pattern").agg(
            F.count("*").alias("all"), *(F.count_if(F.col("rank") == k).alias(f"kind{k}") for k in kinds)
        )
        best = F.greatest(*(F.struct(F.col(f"kind{k}").alias("known"), F.lit(k).alias("rank")) for k in kinds))
        trusted = sides.select("pattern", "all", best.alias("best"))
        trusted = trusted.where((F.col("best.known") >= MIN_KNOWN) & (F.col("best.known") >= MIN_SHARE * F.col("all")))
        found = links.join(trusted.select("pattern", "best.rank"), "pattern").groupBy("value").agg(F.max("rank").alias("rank"))
        known = cut_lineage(known.unionByName(found).groupBy("value").agg(F.max("rank").alias("rank")))
    seeds = links.where("seed is not null").select("value")
    return known.join(seeds, "value", "left_anti")


def with_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, matches, spans``: the matches of the formats, and these with the spans
    that contexts add; ``rank`` is the place of the kind in ``FORMATS``."""
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))
    keyed = docs.select(F.when(F.col(doc_id).isNotNull(), key).alias("doc"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    keyed = keyed.withColumn("found", format_spans(F.col("text")))
    occurrences = cut_lineage(_occurrences(keyed))
    fresh = occurrences.where("rank is null").drop("rank").join(_found_by_context(occurrences), "value")
    span = F.struct("start", "rank", "end", "value")
    added = fresh.where("doc is not null").groupBy("doc").agg(F.collect_set(span).alias("added"))
    joined = keyed.select("doc", "id", "found").join(added, "doc", "left")
    apart = F.filter("added", lambda a: ~F.exists("found", lambda m: (m["start"] < a["end"]) & (a["start"] < m["end"])))
    spans = F.array_sort(F.concat("found", F.coalesce(apart, F.array().cast(SPANS))))
    return joined.select(F.col("id").alias("doc_id"), F.col("found").alias("matches"), spans.alias("spans"))
