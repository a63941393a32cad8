"""Usage ingest: defaults, repeated ids, and reruns that change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from quire.operators.usage import append_usage
from quire.plans import usage as plans
from tests.oracle import assert_same

AS_OF = dt.datetime(2024, 6, 15, tzinfo=dt.timezone.utc)


def test_matches_reference_sql_and_reruns_change_nothing(spark, sf001):
    first = plans.append_usage_logs(spark, sf001)
    assert_same(first, sf001, plans.APPEND_USAGE_LOGS_SQL)
    again = plans.append_usage_logs(spark, sf001)
    assert_same(again, sf001, plans.APPEND_USAGE_LOGS_SQL)


def test_defaults_and_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="quire-usage-"), "usage")
    rows = spark.createDataFrame(
        [("1", "u", None, None), ("2", "u", "", dt.datetime(2024, 5, 3, tzinfo=dt.timezone.utc)),
         ("2", "u", "", dt.datetime(2024, 5, 3, tzinfo=dt.timezone.utc)), ("3", None, "export_pdf", None)],
        "id string, user_id string, action string, created_at timestamp")
    out = {r.id: r for r in append_usage(rows, path, AS_OF).collect()}
    assert set(out) == {"1", "2"}
    assert out["1"].action == "export_pdf" and out["1"].month == dt.date(2024, 6, 1)
    assert out["2"].month == dt.date(2024, 5, 1)
    assert sorted(p for p in os.listdir(path) if p.startswith("month=")) == ["month=2024-05-01", "month=2024-06-01"]


def test_a_month_is_stored_in_few_files(spark, tmp_path):
    rows = spark.range(4000).repartition(8).selectExpr(
        "string(id) id", "'u' user_id", "'export' action", "timestamp'2024-01-05' + make_dt_interval(int(id % 90)) created_at")
    path = str(tmp_path / "usage")
    assert append_usage(rows, path, AS_OF).count() == 4000
    assert {folder.name: len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "usage").glob("month=*")} == {
        f"month=2024-0{m}-01": 1 for m in (1, 2, 3, 4)}
