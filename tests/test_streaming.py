import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardrisk.plans import inputs
from cardrisk.plans.modeling import trained_model
from cardrisk.sources.schemas import VERDICT_REPORT_COLUMNS
from cardrisk.streaming import feed_stream as fs
from tests.compare import row_multiset


def _land(spark, tables_dir, landing, parts, which):
    """Copy the feed table into ``parts`` files by feed_seq range; write those in ``which``."""
    pdf = inputs.feed(spark, tables_dir).orderBy("feed_seq").toPandas()
    pdf["received_at"] = pdf["received_at"].dt.tz_localize("UTC")
    size = -(-len(pdf) // parts)
    for k in which:
        chunk = pdf.iloc[k * size : (k + 1) * size]
        table = pa.Table.from_pandas(chunk, preserve_index=False)
        pq.write_table(table, os.path.join(landing, f"feed-{k:03d}.parquet"), coerce_timestamps="us")
        time.sleep(0.05)


def _rows(df):
    return row_multiset(df.toPandas(), df.columns)


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_dedupe_stream_survives_restart(spark, medium, run_dir):
    landing = os.path.join(run_dir, "landing")
    os.makedirs(landing)
    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")
    _land(spark, medium, landing, 5, [0, 1])
    fs.start_dedupe(fs.read_feed_stream(spark, landing, files_per_trigger=1), out, ck).awaitTermination()
    _land(spark, medium, landing, 5, [2, 3, 4])
    fs.start_dedupe(fs.read_feed_stream(spark, landing, files_per_trigger=1), out, ck).awaitTermination()
    got = fs.first_arrival_table(spark, out)
    lines = inputs.parsed_lines(spark, medium).where("trans_num IS NOT NULL")
    firsts = lines.groupBy("trans_num").agg(F.min("feed_seq").alias("feed_seq"))
    want = lines.join(firsts, ["trans_num", "feed_seq"]).select(*got.columns)
    assert got.count() == got.select("trans_num").distinct().count()
    assert _rows(got) == _rows(want)


def test_hourly_stream_equals_batch(spark, medium, run_dir):
    landing = os.path.join(run_dir, "landing")
    os.makedirs(landing)
    _land(spark, medium, landing, 4, range(4))
    silver, ck1 = os.path.join(run_dir, "silver"), os.path.join(run_dir, "ck1")
    fs.start_dedupe(fs.read_feed_stream(spark, landing, files_per_trigger=1), silver, ck1).awaitTermination()
    out, ck = os.path.join(run_dir, "out"), os.path.join(run_dir, "ck")
    updates = fs.hourly_updates(fs.read_first_arrivals(spark, silver))
    fs.start_changelog(updates, out, ck).awaitTermination()
    got = fs.hourly_volume(fs.current_table(spark, out, ["hour_start", "cc_num"], fs.HOURLY_PAIRS_SCHEMA))
    lines = inputs.parsed_lines(spark, medium).where("trans_num IS NOT NULL")
    firsts = lines.groupBy("trans_num").agg(F.min("feed_seq").alias("feed_seq"))
    batch = lines.join(firsts, ["trans_num", "feed_seq"]).withColumn("t", fs.event_time()).where("t IS NOT NULL")
    want = batch.groupBy(F.date_trunc("hour", "t").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum("amt").alias("amount"), F.count_distinct("cc_num").alias("cards")
    )
    assert _rows(got.select(*want.columns)) == _rows(want)


def _first_arrival_lines(spark, folder):
    lines = inputs.parsed_lines(spark, folder).where("trans_num IS NOT NULL")
    firsts = lines.groupBy("trans_num").agg(F.min("feed_seq").alias("feed_seq"))
    return lines.join(firsts, ["trans_num", "feed_seq"]).withColumn("t", fs.event_time())


def test_card_totals_stream_equals_batch(spark, odd):
    from cardrisk.plans import streams

    got = streams.stream_card_spend_totals(spark, odd)
    want = _first_arrival_lines(spark, odd).groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amt").alias("amount"),
        F.max("t").alias("last_event_time"),
        F.max("received_at").alias("last_received_at"),
    )
    assert _rows(got) == _rows(want.select(*got.columns))


def test_velocity_alerts_stream_equals_batch(spark, odd):
    from cardrisk.plans import streams

    got = streams.stream_card_velocity_alerts(spark, odd)
    start = F.timestamp_seconds(F.floor(F.unix_timestamp("t") / 600) * 600).cast("timestamp_ntz")
    want = (
        _first_arrival_lines(spark, odd)
        .where("t IS NOT NULL")
        .groupBy("cc_num", start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("txns"), F.sum("amt").alias("amount"))
        .where("txns >= 3")
    )
    assert _rows(got) == _rows(want.select(*got.columns))


@pytest.mark.parametrize(
    "name", ["stream_dedupe_feed", "stream_hourly_volume", "stream_card_spend_totals", "stream_card_velocity_alerts"]
)
def test_stream_tables_match_sql(spark, medium, name):
    from cardrisk.plans import streams
    from tests.compare import assert_same_rows

    assert_same_rows(getattr(streams, name)(spark, medium), getattr(streams, name.upper() + "_SQL"), medium)
