"""Physical-plan checks: no Python evaluation or Cartesian products on the hot paths,
and scans read only the columns the job needs."""

import pytest

from cardrisk.plans import features, reports


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_history_scan_is_pruned(spark, medium, capsys):
    plan = _plan(reports.fraud_rate_by_category(spark, medium), capsys)
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("street" not in s and "unix_time" not in s for s in scans)
