"""Feed lines with huge numbers of separators or quotes get an outcome like any other."""

import pytest

from cardrisk.sources import feed_lines


@pytest.mark.parametrize(
    ("value", "reason"),
    [
        ("," * 100_000, "field_count"),
        ('"' + '""' * 100_000 + '"', "field_count"),
        ('"' * 100_001, "field_count"),
        ('4111,a,b,t1,2025-07-01,10:00:00,1,c,"' + '""' * 100_000 + '",5.00,1.0,2.0', None),
        ("4111,a,b,t1,2025-07-01,10:00:00,1,c," + "m" * 1_000_000 + ",5.00,1.0,2.0", None),
    ],
)
def test_outcome(spark, value, reason):
    feed = spark.createDataFrame([(1, None, value)], "feed_seq long, received_at timestamp, value string")
    row = feed_lines.classify_feed_lines(feed).first()
    assert row.reason == reason
    if reason is None:
        assert len(row.fields) == 12
        assert feed_lines.typed_lines(feed_lines.classify_feed_lines(feed)).first().merchant in ('"' * 100_000, "m" * 1_000_000)
