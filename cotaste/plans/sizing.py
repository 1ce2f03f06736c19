"""Size-based planning decisions, made from plan statistics without running a Spark job."""

from pyspark.sql import DataFrame

from cotaste.plans.scratch import store

# Minimum input size that justifies the overhead of a separate task.
SMALLEST_TASK_BYTES = 256 * 1024
# Compressed input of this size expands to a few hundred megabytes when sorted and grouped.
GROUPING_TASK_BYTES = 8 * 1024 * 1024


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _input_bytes(rows: DataFrame) -> list[int]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]


def has_small_inputs(rows: DataFrame) -> bool:
    return max(_input_bytes(rows)) <= _broadcast_threshold(rows)


def core_count(rows: DataFrame) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return rows.sparkSession.sparkContext.defaultParallelism


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame) -> int:
    """Return a task count that scales with the input size, keeping the data per task bounded."""
    total_bytes = sum(_input_bytes(rows))
    is_size_known = total_bytes < rows.sparkSession._jconf.defaultSizeInBytes()
    return max(
        core_count(rows),
        (
            total_bytes // GROUPING_TASK_BYTES + 1
            if is_size_known
            else shuffle_partitions(rows)
        ),
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the optimiser's size estimate is within the session's broadcast threshold."""
    return _estimated_bytes(rows) <= _broadcast_threshold(rows)


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` only filters and projects a file scan, so recomputing it needs no shuffle."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def store_if_large(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` for reuse, unless its inputs are small enough to rescan cheaply."""
    return rows if has_small_inputs(rows) else store(rows)


def fan_out(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size.

    Adaptive query execution sizes partitions by input bytes, so it would give such a step too few tasks.
    """
    n_tasks = core_count(rows)
    if not has_small_inputs(rows):
        n_tasks = max(n_tasks, shuffle_partitions(rows))
    return rows.repartition(n_tasks, *columns)


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to give every core a split, ahead of expensive parsing."""
    if rows.isStreaming:
        return rows
    size_bytes = _estimated_bytes(rows)
    n_cores = core_count(rows)
    if (
        2 * SMALLEST_TASK_BYTES
        <= size_bytes
        < n_cores * rows.sparkSession._jconf.filesMaxPartitionBytes()
    ):
        return rows.repartition(min(n_cores, size_bytes // SMALLEST_TASK_BYTES))
    return rows
