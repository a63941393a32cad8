"""The command-line runner writes a job's result."""

from __future__ import annotations

import os
import tempfile

from quire.__main__ import main


def test_runner_writes_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="quire-cli-"), "seats")
    main(["quotas.team_seats", sf001, "--out", out])
    rows = spark.read.parquet(out)
    assert rows.columns == ["team_id", "owner_id", "seats_used", "is_full"]
    assert rows.count() == spark.read.parquet(os.path.join(sf001, "teams.parquet")).count()
