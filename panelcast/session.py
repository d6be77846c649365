"""Session helpers: building a session, and the shared folder jobs write into.

Jobs that write tables (the clean feed, the wide table, staging, the star
schema, saved models) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared storage on a cluster, so a
written table survives the loss of any executor. The setting is read from the
session; :func:`build_session` sets one only when none is configured (local
runs and tests).
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app: str = "panelcast", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    ANSI mode, UTC session time, AQE with skew-join handling, and a checkpoint
    folder. Without ``shuffle_partitions`` the cluster's own setting holds. Extra ``conf`` entries are passed through unchanged.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a local one only for local masters.

    On a cluster the folder must be configured (shared storage); a folder
    local to one machine would not survive executor loss, so none is invented.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None) \
        or sc.getConf().get(CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder for this cluster")
    path = tempfile.mkdtemp(prefix="panelcast-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_root(spark: SparkSession) -> str:
    """The shared folder below which jobs write their tables."""
    root = spark.conf.get(CHECKPOINT_KEY, None) \
        or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    ensure_checkpoint_dir(spark)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") + "/panelcast"


def source_tag(source_dir: str) -> str:
    """A short name for a source folder, for what is kept per folder."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def name_stored(spark: SparkSession, kind: str, source_dir: str, path: str | None) -> None:
    """Tell jobs on ``source_dir`` where the ``kind`` of table they need is already stored.

    It is a session setting of its own for each source folder, so jobs on other folders
    never read it. None takes it back.
    """
    key = f"panelcast.{kind}.{source_tag(source_dir)}"
    if path is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, path)


def stored(spark: SparkSession, kind: str, source_dir: str) -> str | None:
    """What :func:`name_stored` named, or None."""
    return spark.conf.get(f"panelcast.{kind}.{source_tag(source_dir)}", None)


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; each run gets its own."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts the lineage.

    Against a checkpoint the rows are compressed, computed once and read by column. Rows
    keep no order; where that or the partitions count, take :func:`checkpoint`."""
    path = job_dir(df.sparkSession, "rows")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame, eager: bool = True) -> DataFrame:
    """Reliable checkpoint into the shared folder, cutting the lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
