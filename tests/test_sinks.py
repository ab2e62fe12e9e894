from cardrisk.plans import features
from cardrisk.sources import csv_files, sinks
from cardrisk.sources.schemas import UNLABELLED_TXNS


def test_preview_is_repeatable_top_n(spark, small):
    df = features.verdict_report_fixed(spark, small)
    first = [r.trans_num for r in sinks.preview_rows(df, 5).collect()]
    again = [r.trans_num for r in sinks.preview_rows(df.repartition(3), 5).collect()]
    assert first == again == sorted(r.trans_num for r in df.collect())[:5]


def test_write_table_csv_round_trip(spark, small, tmp_path):
    from cardrisk.plans import inputs

    txns = inputs.history(spark, small).drop("is_fraud")
    sinks.write_table(txns, str(tmp_path / "t"), fmt="csv")
    back = csv_files.read_headered_csv(spark, str(tmp_path / "t"), UNLABELLED_TXNS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, txns.collect()), key=str)
