"""Session construction and the shared scratch folder.

Jobs that cut lineage or stage intermediate tables write under the folder
the cluster names in ``spark.checkpoint.dir``.  Only a local session with no
such setting gets a private folder of its own (tests and laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the pipeline relies on.  UTC keeps timestamps and
# month boundaries independent of the machine's zone; AQE coalesces the small
# post-aggregation partitions and splits skewed join partitions at run time.
PIPELINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tarmac", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the pipeline."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(PIPELINE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sizing_conf(fact_bytes: int, total_cores: int, target_partition_bytes: int = 512 << 20,
                max_partitions: int | None = None) -> dict:
    """Shuffle and scan settings for a cluster reading ``fact_bytes`` of raw flights.

    The one large shuffle (deduplication) starts with enough partitions for
    each to hold about ``target_partition_bytes`` - sort buffers spill in a
    few runs at most - with at least two per core.  ``max_partitions`` may bound
    them, which makes each larger; adaptive execution then coalesces the small
    post-aggregation stages.  Scan splits are sized the same way.
    """
    wanted = -(-fact_bytes // target_partition_bytes)
    partitions = max(2 * total_cores, wanted)
    if max_partitions is not None:
        partitions = min(partitions, max_partitions)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context).  A local session without one gets a fresh private folder;
    a cluster session without one is a configuration error, because a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tarmac-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def stored_model(spark: SparkSession, model):
    """``model`` written to the shared folder and read back.

    A freshly fitted model keeps a summary of its training that refers to the
    session.  Tasks can't be sent that once the session has observed a query.
    """
    path = new_run_dir(spark, "model")
    model.save(path)
    return type(model).load(path)
