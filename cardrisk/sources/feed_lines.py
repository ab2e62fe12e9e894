"""Parsing of raw, headerless transaction lines.

A feed line holds twelve comma-separated fields. A field wrapped in double quotes may
contain commas, and a doubled quote inside it stands for one quote. Parsing is done with
native regular-expression functions rather than a per-row Python parser, so it stays in
the JVM and inside generated code, and it yields the exact field count that a CSV reader
hides (a trailing empty field, an extra field).

Every line ends up in exactly one of two tables: the typed transactions
(:func:`parse_transaction_lines`) or the rejects with a reason
(:func:`reject_feed_lines`). The reasons, checked in this order, are:

``blank``        the line is empty or white space only
``header``       the first field is the text ``cc_num``
``field_count``  not exactly twelve fields, or quoting that cannot be split
``card``         the card number is not a whole number
``amount``       the amount is not a decimal number
``coordinates``  a merchant coordinate is not a decimal number
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.sources.schemas import FEED_LINE_FIELDS

# One CSV field: a quoted field (inner quotes doubled) or a run of ordinary characters.
# No part of a field can match in two ways, so every loop keeps what it has taken (++ and
# *+). Java's regex engine then iterates over quotes and fields instead of recursing, which
# would overflow the stack on a line with thousands of them.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_WELL_FORMED = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_EACH_FIELD = rf",({_FIELD})"
_BLANK = r"^\s*\z"
_WHOLE_NUMBER = r"^[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

REASONS = ["blank", "header", "field_count", "card", "amount", "coordinates"]

_FIELD_INDEX = {name: i for i, name in enumerate(FEED_LINE_FIELDS)}


def _split_fields(value: Column) -> Column:
    """Unquoted fields of a well-formed line, NULL for a line that cannot be split."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), value), F.lit(_EACH_FIELD), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    return F.when(value.rlike(_WELL_FORMED), unquoted)


def _field(fields: Column, name: str) -> Column:
    return F.get(fields, _FIELD_INDEX[name])


def classify_feed_lines(feed: DataFrame) -> DataFrame:
    """Add ``fields`` (the unquoted field texts) and ``reason`` (NULL for a valid line)."""
    value = F.col("value")
    fields = F.col("fields")
    first_text = F.coalesce(F.get(fields, 0), F.substring_index(value, ",", 1))
    card = F.trim(_field(fields, "cc_num"))
    amount = F.trim(_field(fields, "amt"))
    lat = F.trim(_field(fields, "merch_lat"))
    lon = F.trim(_field(fields, "merch_long"))
    reason = (
        F.when(value.rlike(_BLANK), F.lit("blank"))
        .when(first_text == "cc_num", F.lit("header"))
        .when(fields.isNull() | (F.size(fields) != len(FEED_LINE_FIELDS)), F.lit("field_count"))
        .when(~F.coalesce(card.rlike(_WHOLE_NUMBER), F.lit(False)) | card.try_cast("bigint").isNull(), F.lit("card"))
        .when(~F.coalesce(amount.rlike(_DECIMAL), F.lit(False)), F.lit("amount"))
        .when(
            ~F.coalesce(lat.rlike(_DECIMAL), F.lit(False)) | ~F.coalesce(lon.rlike(_DECIMAL), F.lit(False)),
            F.lit("coordinates"),
        )
    )
    # The split is produced by a generator (explode of a one-element array): filters on
    # the reason cannot be pushed below it, so each line is split once, not once per
    # use of its fields.
    split = feed.withColumn("fields", F.explode(F.array(_split_fields(value))))
    return split.withColumn("reason", reason)


def typed_lines(classified: DataFrame) -> DataFrame:
    """Typed columns of the valid lines of a classified feed."""
    fields = F.col("fields")

    def text(name: str) -> Column:
        return F.nullif(_field(fields, name), F.lit("")).alias(name)

    def number(name: str, type_name: str) -> Column:
        return F.trim(_field(fields, name)).try_cast(type_name).alias(name)

    return classified.where(F.col("reason").isNull()).select(
        "feed_seq",
        "received_at",
        number("cc_num", "bigint"),
        text("first"),
        text("last"),
        text("trans_num"),
        text("trans_date"),
        text("trans_time"),
        text("unix_time"),
        text("category"),
        text("merchant"),
        number("amt", "double"),
        number("merch_lat", "double"),
        number("merch_long", "double"),
    )


def parse_transaction_lines(feed: DataFrame) -> DataFrame:
    """Valid feed lines as typed transactions, one row per valid line (copies kept)."""
    return typed_lines(classify_feed_lines(feed))


def reject_feed_lines(feed: DataFrame) -> DataFrame:
    """Lines that cannot be parsed, with the first reason that applies."""
    return classify_feed_lines(feed).where(F.col("reason").isNotNull()).select("feed_seq", "value", "reason")
