"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the library's jobs are tuned for.  Adaptive execution re-plans joins
#: at runtime from measured sizes (broadcasting only sides that really are small)
#: and splits skewed partitions; UTC keeps timestamp rendering stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

#: Spark's own broadcast threshold, and the size up to which measured lookup tables are broadcast.
DEFAULT_THRESHOLD = "10485760b"
LOOKUP_BYTES = 128 << 20


def build_session(
    master: str | None = None,
    app_name: str = "ratekit",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this must be a folder every executor can reach (HDFS, S3, ...),
    named by ``spark.checkpoint.dir``.  Reliable checkpoints and the tables the
    jobs write both live below it, so a lost executor never loses state.  Only a
    local-mode session without the setting gets a private scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured and sc.master.startswith("local"):
        # Single-machine session: a private scratch folder is shared by construction.
        configured = tempfile.mkdtemp(prefix="ratekit-checkpoints-")
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared folder "
            "(or call sparkContext.setCheckpointDir) before running ratekit jobs"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def _bytes(text: str) -> int:
    """A Spark size setting (``10485760b``, ``64MB``, ``-1``) in bytes."""
    m = re.fullmatch(r"\s*(-?\d+)\s*([kmgtp]?)i?b?\s*", text.lower())
    if not m:
        return -1
    return int(m.group(1)) * 1024 ** "_kmgtp".index(m.group(2) or "_")


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes (negative: never broadcast)."""
    return _bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", DEFAULT_THRESHOLD))


def lookup_limit(spark: SparkSession) -> int:
    """Bytes up to which a table of measured size is broadcast to look up every rating in it.

    Spark's default threshold is meant for estimated sizes.  Kept to it, a catalogue or user table of some
    hundred thousand rows would have all ratings shuffled.  A session with a lower threshold keeps its own.
    """
    limit = broadcast_limit(spark)
    return limit if limit < _bytes(DEFAULT_THRESHOLD) else max(limit, LOOKUP_BYTES)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` spread over at least as many partitions as the session has cores.

    An input stored as a few large files (or one row group) is read by a few
    tasks, and every table derived from it inherits that.  When the plan has
    fewer partitions than the default parallelism the rows are redistributed
    once, hashed on ``keys`` (which should spread the rows well; hashing
    keeps retries deterministic without sorting); an input of many files is
    returned unchanged, with no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, *keys)
    return df


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
