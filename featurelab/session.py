"""Session construction and the shared folders jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "featurelab.output.dir"
#: Most rows in one part of a table that models are fitted on, about.
PART_ROWS = 100_000


def build_session(master: str | None = None, app_name: str = "featurelab",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with settings the jobs rely on.

    Adaptive execution stays on so joins against small aggregated sides become broadcasts
    only after their real size is known, and skewed shuffle partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = "12g"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    It is read from the session (``spark.checkpoint.dir`` or the context's checkpoint dir).
    Only when nothing is configured, as in a local test session, a fresh folder is created.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="featurelab-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, job: str) -> str:
    """Folder a job publishes its tables under.

    ``featurelab.output.dir`` wins; otherwise a ``featurelab-output`` folder next to the
    checkpoint folder is used, so outputs land on the same shared storage.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        ck = checkpoint_dir(spark)
        base = ck.rstrip("/").rsplit("/", 1)[0] + "/featurelab-output"
    return f"{base.rstrip('/')}/{job}"


def run_scoped_dir(spark: SparkSession, job: str) -> str:
    """A fresh sub-folder of the job's output folder, unique to this run."""
    return f"{output_dir(spark, job)}/run-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be listed with the os module."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def materialize(df):
    """Cut a DataFrame's lineage by writing it to the shared checkpoint folder.

    Iterative fits and cross-validation loops read their input many times; a reliable
    checkpoint keeps them from recomputing cleaning, splits and fold numbering on every
    pass, and survives the loss of an executor (unlike a local checkpoint).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_in_parts(df):
    """Like materialize, with at most about PART_ROWS rows in each part.

    Shuffles gather compact rows into few parts. Model fits blow those rows up to vectors, which a
    task holds and reads again in each pass, so parts must not grow with the table.
    """
    stored = materialize(df)
    parts = stored.count() // PART_ROWS + 1
    return stored if parts <= stored.rdd.getNumPartitions() else materialize(stored.repartition(parts))


def spread(df):
    """Stored rows in at least as many parts as there are cores, for passes that do much work on each row."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else materialize(df.repartition(cores))
