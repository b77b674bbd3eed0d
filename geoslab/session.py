"""Session helpers: shared work folders and the settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.geoslab.outputDir"


def build_session(master: str = "local[*]", app: str = "geoslab", **conf) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution stays on so shuffle partitions are coalesced and
    skewed joins are split at run time.  Callers on a cluster pass their own
    master and shuffle partition count.
    """
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    for k, v in conf.items():
        b = b.config(k.replace("_", "."), v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the session names none (as in a local test run), a fresh folder is
    created and registered, so that ``DataFrame.checkpoint`` works.  On a
    cluster no such folder would be shared, so the session has to name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf = tempfile.mkdtemp(prefix="geoslab-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def _base_dir(spark: SparkSession) -> str:
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = checkpoint_dir(spark)
    return base.rstrip("/") + "/geoslab-output"


def output_path(spark: SparkSession, name: str) -> str:
    """Stable location of a named output dataset (rerun replaces it)."""
    return f"{_base_dir(spark)}/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh location for intermediate data of one run."""
    return f"{_base_dir(spark)}/_scratch/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "stage"):
    """Write ``df`` to a fresh folder under the checkpoint directory and read it back.

    One job, and the result's lineage starts at the written files, so a lost
    executor re-reads them instead of recomputing the whole plan.  Used to cut
    lineage in iterative jobs and before a result feeds several branches.
    """
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/geoslab-stages/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)
