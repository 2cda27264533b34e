"""Session defaults and the shared work folder for jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Session settings the analyses are tuned for; applied by `build_session`.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",  # checkpoints go once nothing uses them
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName("fathomkit")
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is the shared, executor-visible
    location for checkpoints and written intermediate tables). In local mode
    an unset value is filled with a fresh folder so that tests can run.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="fathomkit-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/fathomkit/{job}-{uuid.uuid4().hex[:12]}"


def folder_reader(spark: SparkSession) -> DataFrameReader:
    """A reader for tables of many folders, such as one per run.

    A few tasks per core list them; by default each folder is listed by a task of its own.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))
    return spark.read


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and saved below the shared checkpoint folder.

    For intermediate results that a plan reads several times (each read would
    otherwise repeat every shuffle that produced them); the returned frame
    reads the saved copy, so a lost executor does not recompute its lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
