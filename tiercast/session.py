"""Spark session settings and the shared folder that jobs write their tables into."""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of lookups whose
# measured size is small, skewed-partition splitting for hot destinations and markets,
# partition coalescing) and UTC session time so dates mean the same on every executor.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

ROWS_PER_PARTITION = 200_000


def build_session(master: str = "local[*]", app: str = "tiercast", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime settings of RECOMMENDED_CONF to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # a static setting fixed by the cluster stays as it is
            pass


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Hold a runtime setting for the length of a `with` block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def sized_shuffles(*tables: DataFrame):
    """Let the shuffles of a `with` block have a partition for every ROWS_PER_PARTITION rows of `tables`, so
    that what one task sorts, holds or spills doesn't grow with them. Adaptive execution joins partitions
    that turn out small, and a session that asks for more partitions keeps them."""
    spark, key = tables[0].sparkSession, "spark.sql.shuffle.partitions"
    filled = sum(t.count() for t in tables) // ROWS_PER_PARTITION + 1
    with setting(spark, key, str(max(filled, int(spark.conf.get(key))))):
        yield


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the cluster's `spark.checkpoint.dir`.

    On a cluster this names shared storage that every executor can reach, and the library
    never invents a machine-local fallback there. Only a local-mode session without the
    setting gets a fresh scratch folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
        # a single-machine session: its own scratch folder is as shared as it gets
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tiercast-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output of job `name`; earlier runs are left untouched."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tables/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def stable_dir(spark: SparkSession, name: str, source: str) -> str:
    """A folder that stays the same for the same job and input, for idempotent appends."""
    import hashlib

    digest = hashlib.sha1(os.path.abspath(source).encode() if "://" not in source
                          else source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tables/{name}/{digest}"


def materialize(df, name: str, partition_by: list[str] | None = None):
    """Write `df` as parquet into a fresh folder of the shared directory and return the
    written table. Used where one intermediate feeds several branches of a plan: the
    branches then read it (with partition pruning and column pruning) instead of each
    recomputing it, and a lost executor never forces the upstream stages to rerun. An empty
    table keeps its columns: a partitioned one leaves no file that could tell them."""
    path = run_dir(df.sparkSession, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
