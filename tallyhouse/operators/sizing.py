"""Size estimates for choosing between a broadcast and a shuffle without running a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TINY_BYTES = 128 * 1024
MAX_TINY_BYTES = 10 * 1024 * 1024

# Compressed columnar data expands roughly 30x when a task holds it in memory as rows.
TASK_BYTES = 8 * 1024 * 1024
MAX_TASKS = 100_000

_SMALL_TASK_BYTES = 512 * 1024


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of all source tables in the plan of ``rows``.

    Spark estimates a join as the product of its input sizes, which greatly overestimates even a
    denormalized product catalogue. The sum is the right bound for many-to-one lookups, filters
    and aggregates. A table of unknown size, such as a JDBC source, is treated as unbounded.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )


def fits_broadcast(rows: DataFrame, beside: DataFrame | None = None) -> bool:
    """Whether the inputs of ``rows`` stay within ``spark.sql.autoBroadcastJoinThreshold``.

    Tiny inputs always fit. Otherwise a cluster that turns automatic broadcasts off would shuffle
    the whole fact to look up two dozen territories. ``beside`` names the table that a broadcast
    keeps in place: a 64th of its size is tiny too, up to Spark's default threshold.
    """
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    input_bytes = estimate_input_bytes(rows)
    if input_bytes <= max(sql_conf.autoBroadcastJoinThreshold(), TINY_BYTES):
        return True
    if beside is None or input_bytes > MAX_TINY_BYTES:
        return False
    return input_bytes <= TINY_BYTES * _estimate_task_count(beside, TASK_BYTES)


def broadcast_if_fits(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size allows; otherwise let Spark pick the strategy."""
    return rows.hint("broadcast") if fits_broadcast(rows) else rows


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def required_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, or more if tasks would exceed ``TASK_BYTES``."""
    return max(
        shuffle_partitions(rows.sparkSession), _estimate_task_count(rows, TASK_BYTES)
    )


def explicit_partitions(rows: DataFrame) -> int | None:
    """Return ``required_partitions`` if the count must be set explicitly, otherwise ``None``.

    Configuring enough shuffle partitions does not keep tasks within ``TASK_BYTES``. Unless the
    count is explicit, AQE coalesces partitions by compressed size, down to one per core.
    """
    exceeds_task_size = _estimate_task_count(
        rows, TASK_BYTES, if_unknown=1
    ) > _min_coalesced_partitions(rows.sparkSession)
    return required_partitions(rows) if exceeds_task_size else None


def repartition_if_needed(
    rows: DataFrame, num_partitions: int | None, *key: str
) -> DataFrame:
    """Repartition by ``key`` before a join or aggregate if ``explicit_partitions`` gave a count."""
    return rows.repartition(num_partitions, *key) if num_partitions else rows


def fixed_partitions(rows: DataFrame, times_held: int = 1) -> int:
    """Like ``required_partitions``, but for a shuffle whose partitions AQE cannot coalesce.

    The per-task size limit is divided by ``times_held``, the number of copies a task buffers.
    """
    spark = rows.sparkSession
    min_partitions = _estimate_task_count(rows, TASK_BYTES // times_held)
    if spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "false":
        return max(shuffle_partitions(spark), min_partitions)
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        _estimate_task_count(rows, _SMALL_TASK_BYTES),
    )
    return max(parallelism, min_partitions)


def _min_coalesced_partitions(spark: SparkSession) -> int:
    """Return the minimum partition count of a large shuffle after AQE coalescing."""

    def is_enabled(setting: str) -> bool:
        return spark.conf.get(f"spark.sql.adaptive.{setting}").lower() == "true"

    if not (is_enabled("enabled") and is_enabled("coalescePartitions.enabled")):
        return shuffle_partitions(spark)
    if not is_enabled("coalescePartitions.parallelismFirst"):
        return 1
    return min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def _estimate_task_count(
    rows: DataFrame, bytes_per_task: int, if_unknown: int | None = None
) -> int:
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    if input_bytes >= spark._jsparkSession.sessionState().conf().defaultSizeInBytes():
        return if_unknown or shuffle_partitions(spark)
    return min(input_bytes // bytes_per_task + 1, MAX_TASKS)
