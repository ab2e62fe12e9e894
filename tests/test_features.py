import pytest

from cardrisk.plans import features as plan
from tests.compare import assert_same_rows

CASES = [
    (plan.training_features, plan.TRAINING_FEATURES_SQL),
    (plan.transaction_timestamp, plan.TRANSACTION_TIMESTAMP_SQL),
    (plan.unknown_card_transactions, plan.UNKNOWN_CARD_TRANSACTIONS_SQL),
    (plan.parse_transaction_lines, plan.PARSE_TRANSACTION_LINES_SQL),
    (plan.reject_feed_lines, plan.REJECT_FEED_LINES_SQL),
    (plan.feed_transaction_date, plan.FEED_TRANSACTION_DATE_SQL),
    (plan.scoring_features, plan.SCORING_FEATURES_SQL),
    (plan.verdict_report_fixed, plan.VERDICT_REPORT_FIXED_SQL),
    (plan.late_arriving_feed_lines, plan.LATE_ARRIVING_FEED_LINES_SQL),
    (plan.dedupe_feed_lines, plan.DEDUPE_FEED_LINES_SQL),
    (plan.clean_merchant_names, plan.CLEAN_MERCHANT_NAMES_SQL),
    (plan.point_in_time_cardholder_join, plan.POINT_IN_TIME_CARDHOLDER_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, medium, odd, job, sql):
    for folder in (medium, odd):
        assert_same_rows(job(spark, folder), sql, folder)


def test_as_of_join_small_chunks_match(spark, odd):
    """Tiny chunks force most versions to be carried across chunk boundaries."""
    from cardrisk.operators.asof import latest_version_as_of

    ev = spark.createDataFrame(
        [(1, "a", 5), (1, "b", 10), (1, "c", 25), (1, "d", 3), (2, "e", 7), (3, "f", 100)],
        "k int, id string, t long",
    )
    vs = spark.createDataFrame([(1, 4, "x"), (1, 10, "y"), (2, 8, "z"), (3, 1, "w")], "k int, v long, p string")
    got = latest_version_as_of(ev, vs, "k", "t", "v", ["p"], chunk_micros=3)
    res = {r.id: (r._version.p if r._version else None) for r in got.collect()}
    assert res == {"a": "x", "b": "y", "c": "y", "d": None, "e": None, "f": "w"}


def test_text_lines_parse_like_the_feed_table(spark, medium, tmp_path):
    from collections import Counter

    from cardrisk.plans import inputs
    from cardrisk.sources import feed_lines, tables

    feed = inputs.feed(spark, medium)
    path = str(tmp_path / "lines")
    feed.orderBy("feed_seq").select("value").coalesce(1).write.text(path)
    from_text = tables.read_feed_text(spark, path)
    assert from_text.count() == feed.count()
    cols = ["cc_num", "trans_num", "trans_date", "trans_time", "category", "merchant", "amt"]
    got = Counter(tuple(r) for r in feed_lines.parse_transaction_lines(from_text).select(*cols).collect())
    want = Counter(tuple(r) for r in feed_lines.parse_transaction_lines(feed).select(*cols).collect())
    assert got == want
    reasons = Counter(r.reason for r in feed_lines.reject_feed_lines(from_text).collect())
    assert reasons == Counter(r.reason for r in feed_lines.reject_feed_lines(feed).collect())


@pytest.mark.parametrize(
    "text,zone,expected",
    [
        ("2012-01-05T00:00:00.000+05:30", "Asia/Kolkata", "2012-01-05"),
        ("2012-01-05T00:00:00.000+05:30", "UTC", "2012-01-04"),
        ("2025-07-03T23:30:00.000Z", "Asia/Kolkata", "2025-07-04"),
        ("2025-07-03T00:00:00.000-04:00", "UTC", "2025-07-03"),
        ("07/03/2025", "UTC", None),
    ],
)
def test_feed_date_in_zone(spark, text, zone, expected):
    from cardrisk.functions.timestamps import feed_date_in_zone, feed_transaction_date

    row = spark.createDataFrame([(text,)], "d string").select(
        feed_date_in_zone("d", zone).alias("z"), feed_transaction_date("d").alias("w")
    ).first()
    assert (row.z.isoformat() if row.z else None) == expected
    if expected is not None:
        assert row.w.isoformat() == text[:10]
