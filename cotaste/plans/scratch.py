"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result that is read more than once, or that feeds a loop, is written as Parquet under
``spark.checkpoint.dir``. This truncates its lineage, survives executor loss, and gives the optimiser
accurate size statistics. Each application uses its own subdirectory, which is deleted on exit.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, wraps

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cotaste.sources.filesystem import ManagedFolder, join_path

# Prefix of the scratch paths that hold intermediate tables rather than job output.
INTERMEDIATE = "table"
SCOPE = "scope"

# The current scope is stored as a Spark local property, so a thread's worker threads inherit it.
_CURRENT_SCOPE = "cotaste.scratch.scope"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WRITE_OPTIONS = {
    # Disable dictionary encoding so that file size, which drives broadcast decisions, is close to in-memory size.
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory.

    It may be unset only in local mode, where it defaults to the system temporary directory.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()


@cache
def _ensure_application_dir(spark: SparkSession, parent: str) -> str:
    path = join_path(parent, f"cotaste-{uuid.uuid4().hex}")
    ManagedFolder(spark, path).remove_at_exit()
    return path


def get_application_dir(spark: SparkSession) -> str:
    """Return the application's shared scratch directory, which is deleted on exit."""
    return _ensure_application_dir(spark, get_checkpoint_dir(spark))


def scratch_path(spark: SparkSession, label: str = "output") -> str:
    """Return a unique path under the current scope, or under the application directory if no scope is active."""
    base_dir = spark.sparkContext.getLocalProperty(
        _CURRENT_SCOPE
    ) or get_application_dir(spark)
    return join_path(base_dir, f"{label}-{uuid.uuid4().hex}")


@contextmanager
def _new_scope(spark: SparkSession) -> Iterator[ManagedFolder]:
    sc = spark.sparkContext
    path = scratch_path(spark, SCOPE)
    folder = ManagedFolder(spark, path)
    outer_scope = sc.getLocalProperty(_CURRENT_SCOPE)
    sc.setLocalProperty(_CURRENT_SCOPE, path)
    try:
        yield folder
    finally:
        sc.setLocalProperty(_CURRENT_SCOPE, outer_scope)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch tables created inside the block when it exits.

    DataFrames returned by operators read from these tables, so they must be consumed within the block.
    """
    with _new_scope(spark) as folder:
        try:
            yield
        finally:
            folder.remove()


def _delete_unused_tables(
    folder: ManagedFolder, in_use: set[str], subdir: str = ""
) -> None:
    for name in folder.names(subdir):
        if name.startswith(SCOPE):
            _delete_unused_tables(folder, in_use, f"{subdir}{name}/")
        elif name.startswith(INTERMEDIATE) and name not in in_use:
            folder.remove_entry(subdir + name)


def frees_intermediates(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function that takes a session so that it deletes intermediate tables its result does not read.

    This includes tables retained by nested calls to other decorated functions.
    """

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with _new_scope(spark) as folder:
            result = query(spark, *args, **kwargs)
        # inputFiles omits files read by subqueries, so skip the cleanup if the plan contains any.
        if result._jdf.queryExecution().analyzed().subqueriesAll().isEmpty():
            _delete_unused_tables(
                folder,
                {name for file in result.inputFiles() for name in file.split("/")},
            )
        return result

    return wrapper


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table and return a DataFrame that reads it."""
    return _write(rows, scratch_path(rows.sparkSession, INTERMEDIATE))


class RollingCheckpoint:
    """Checkpoints for an iterative algorithm; each is deleted once the next has been written."""

    def __init__(self, spark: SparkSession):
        self._path = scratch_path(spark, SCOPE)
        self._folder = ManagedFolder(spark, self._path)
        self._current = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and delete the previous checkpoint, invalidating the DataFrame returned for it."""
        name = f"{INTERMEDIATE}-{uuid.uuid4().hex}"
        materialized = _write(rows, join_path(self._path, name))
        if self._current:
            self._folder.remove_entry(self._current)
        self._current = name
        return materialized


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as that action completes.

    Otherwise they remain until the driver runs garbage collection, and iterative jobs can fill the disks.
    """
    previous_value = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_FREE_SHUFFLES, previous_value)


def store_with_metrics(rows: DataFrame, *aggregates: str) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and evaluate named SQL aggregates over them in the same pass."""
    observation = Observation()
    materialized = store(rows.observe(observation, *map(F.expr, aggregates)))
    return materialized, observation.get


def store_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = store_with_metrics(rows, "count(*) AS n")
    return materialized, metrics["n"]
