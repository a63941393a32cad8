"""Inputs that only show at scale or after long use: part files, late files, trailing text, white space."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quire.functions import settings_json, webhooks
from quire.operators import billing as bill
from quire.operators.usage import append_usage
from quire.plans.billing import PLACEHOLDER_SECRET
from quire.plans.common import Tables
from quire.sources.tables import SCHEMAS, load_accounts
from tests.oracle import normalize


def _rows(df):
    return normalize(tuple(r) for r in df.collect())


@pytest.fixture()
def parts(spark, sf001):
    """The service tables with deliveries and usage as directories of part files."""
    folder = tempfile.mkdtemp(prefix="quire-parts-")
    for name in os.listdir(sf001):
        if name.split(".")[0] in ("billing_events", "usage_logs"):
            spark.read.parquet(f"{sf001}/{name}").repartition(3).write.parquet(f"{folder}/{name}")
        else:
            os.symlink(f"{sf001}/{name}", f"{folder}/{name}")
    return folder


def test_json_followed_by_text_is_rejected(spark):
    # Deliberately corrupted documents, made up for the test.
    docs = spark.createDataFrame([('{"type": "x"}',), ('{"type": "x"} trailing',), ('{"type": "x"}, {}',), ('{"type": "x"}] trailing',),
                                  ('{"type": "x"}} trailing',), ('{"type": "x"}, 1] {',), ("",), (None,)], "doc string")
    got = docs.select(webhooks.body_is_event(F.col("doc"), webhooks.parse_body(F.col("doc"))),
                      settings_json.typed(settings_json.parse(F.col("doc")), "type", "none")).collect()
    assert [tuple(r) for r in got] == [(True, "x")] + [(False, "none")] * 7


def test_appending_undated_usage_again_adds_nothing(spark):
    path = tempfile.mkdtemp(prefix="quire-usage-") + "/usage"
    rows = spark.createDataFrame([("a", "u", None, None)], SCHEMAS["usage_logs"])
    append_usage(rows, path, dt.datetime(2024, 6, 1))
    assert append_usage(rows, path, dt.datetime(2024, 7, 1)).count() == 1


def test_mixed_schema_versions_keep_stored_values(spark, sf001):
    path = tempfile.mkdtemp(prefix="quire-accounts-")
    accounts = Tables(spark, sf001).accounts
    accounts.select("user_id", "tier", "created_at").coalesce(1).write.parquet(f"{path}/t")
    accounts.coalesce(1).write.mode("append").parquet(f"{path}/t")
    loaded = load_accounts(spark, f"{path}/t")
    assert loaded.where("email is not null").count() == accounts.where("email is not null").count()
    unknown = accounts.where("is_admin is null").count()  # explicit nulls stay, rows of the old file get the default
    assert unknown > 0 and loaded.where("is_admin is null").count() == unknown
    assert loaded.where("tier is null").count() == 0


def test_bodies_and_covers_stay_out_of_exchanges(spark, sf001):
    t = Tables(spark, sf001)
    for df in (bill.verify_deliveries(t.billing_events, PLACEHOLDER_SECRET), bill.decode_events(t.billing_events)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "body" not in plan.split("Aggregate")[1].split("Project")[0]
