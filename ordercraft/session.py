"""Shared storage for intermediate results.

Jobs that cut lineage (iterative clipping, dense numbering, streaming state)
write into the folder the cluster names in ``spark.checkpoint.dir``; it must
be on storage every executor can reach.  Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/ordercraft-{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage there.

    A lost executor then recomputes nothing before this point.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Settings for large inputs.  Adaptive execution re-plans partition counts and joins from
# run-time sizes and splits skewed join partitions; the state store keeps streaming state
# off the JVM heap.
LARGE_INPUT_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce to the advisory size rather than keeping as many partitions as cores.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Target shuffle partition size before adaptive coalescing.
SHUFFLE_PARTITION_BYTES = 128 * 2**20


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = SHUFFLE_PARTITION_BYTES, minimum: int = 8) -> int:
    """A starting shuffle partition count for an input of ``input_bytes``.

    Start with enough partitions that each holds about ``partition_bytes``;
    adaptive execution then merges the small ones, so starting high costs little
    while starting low makes partitions spill.
    """
    return max(minimum, -(-input_bytes // partition_bytes))


def apply_large_input_settings(spark: SparkSession, input_bytes: int) -> None:
    """Apply :data:`LARGE_INPUT_SETTINGS` and a shuffle partition count sized for the input.

    The state store provider can only be chosen before a streaming query first
    runs, so it is left alone when the session already names one.
    """
    for key, value in LARGE_INPUT_SETTINGS.items():
        if key == "spark.sql.streaming.stateStore.providerClass" and spark.conf.get(key, None):
            continue
        spark.conf.set(key, value)
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
