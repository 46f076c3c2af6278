"""Spark session helpers and the shared working folder.

Jobs that write intermediate or final tables place them under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
A session without that setting (a local run or a test) gets a private folder
of its own; a cluster session without it is an error, because a
machine-local folder would be invisible to the other executors.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
# Target bytes per shuffle partition, the same as AQE's advisory size below.
PARTITION_BYTES = 256 * 1024 * 1024
# Columnar, compressed Parquet grows several-fold once decoded into rows.
DECODED_GROWTH = 4


def build_session(
    app_name: str = "navette",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time, and its
    skew-join handling splits oversized partitions (one stop, line or sensor
    may carry a large share of the calls, trips or readings). Scan splits and
    AQE's target partition size are 256 MB, a size that keeps task counts
    manageable on very large tables while a partition still fits in an
    executor's memory. Streaming state (deduplication, hourly windows) lives
    in the RocksDB state store, on executor disk rather than in the JVM heap.
    Sessions are forced to UTC so that naive times are never shifted.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context). When neither is set and Spark runs in local mode, a private
    folder is created and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder "
            "that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="navette-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    root = checkpoint_root(spark)
    return join_path(root, "navette", f"{label}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs (``s3a://``, ``hdfs://``) alike."""
    out = base.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``.

    Lists the files with Spark's ``binaryFile`` source selecting only their
    length, so no file content is read and the listing itself is distributed.
    """
    lengths = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .agg(F.sum("length").alias("n"))
        .first()
    )
    return int(lengths["n"] or 0)


def shuffle_partitions_for(stored_bytes: int, task_slots: int) -> int:
    """Partitions for a full shuffle of an input of ``stored_bytes`` on disk, at least ``task_slots``."""
    decoded = stored_bytes * DECODED_GROWTH
    return max(task_slots, math.ceil(decoded / PARTITION_BYTES))


def size_shuffle_partitions(spark: SparkSession, source_dir: str) -> int:
    """Set the shuffle partition count from the size of the input; returns it.

    A full shuffle of the decoded input should give partitions of about
    ``PARTITION_BYTES``, and never fewer partitions than task slots. AQE then
    merges partitions of smaller shuffles (aggregates, filtered sides) at
    run time, and splits skewed join partitions. A count fixed when the
    application was launched (``--conf spark.sql.shuffle.partitions=...``)
    is kept.
    """
    launched = spark.sparkContext.getConf().get(SHUFFLE_PARTITIONS_CONF, None)
    if launched:
        return int(launched)
    partitions = shuffle_partitions_for(
        input_bytes(spark, source_dir), spark.sparkContext.defaultParallelism
    )
    spark.conf.set(SHUFFLE_PARTITIONS_CONF, str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    return partitions
