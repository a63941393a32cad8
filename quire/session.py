"""Session settings and shared output locations."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Setting that overrides the reporting instant used by the bundled jobs.
AS_OF_CONF = "spark.quire.as_of"
#: Reporting instant used when ``spark.quire.as_of`` is not set (UTC).
DEFAULT_AS_OF = "2024-06-15 00:00:00"
#: Setting that overrides where jobs write their tables.
OUTPUT_CONF = "spark.quire.output.dir"


def build_session(master: str | None = None, app_name: str = "quire", **conf: str) -> SparkSession:
    """A session with the settings every job assumes: UTC clock, AQE, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00")


def pin_utc(spark: SparkSession) -> None:
    """Make calendar functions (months, days) use UTC, as every job's periods are UTC.

    The effective zone is read without a default, so a session that inherits
    a non-UTC zone from the JVM is pinned too.
    """
    if spark.conf.get("spark.sql.session.timeZone") not in _UTC_NAMES:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def as_of(spark: SparkSession) -> _dt.datetime:
    """The reporting instant: ``spark.quire.as_of`` if set, else ``DEFAULT_AS_OF`` (UTC)."""
    text = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    return _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for job outputs and checkpoints.

    Order of preference: ``spark.quire.output.dir``, ``spark.checkpoint.dir``, the
    SparkContext checkpoint folder. A local session with none of them gets a
    fresh temporary folder; a cluster session must name a shared folder.
    """
    for candidate in (
        spark.conf.get(OUTPUT_CONF, None),
        spark.conf.get("spark.checkpoint.dir", None),
        _context_checkpoint_dir(spark),
    ):
        if candidate:
            return candidate.rstrip("/")
    if not spark.conf.get("spark.master", "local").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir (or spark.quire.output.dir) to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="quire-")
    spark.conf.set(OUTPUT_CONF, folder)
    return folder


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Spark Connect sessions have no SparkContext; the settings above apply.
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame checkpoints at the shared folder if nothing else does."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's copy of table ``name``; never reused."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tables/{name}/run-{stamp}-{uuid.uuid4().hex[:12]}"
