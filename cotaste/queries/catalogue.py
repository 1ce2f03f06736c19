"""Registry of all predefined queries, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cotaste.jobs.outputs import overwrites_output
from cotaste.jobs.result import JobResult
from cotaste.queries import (
    factor_model,
    graph,
    itemsets,
    neighbourhood,
    ratings,
    reviews,
    similarity,
    streams,
)
from cotaste.sources.writers import write_table

QUERY_MODULES = (
    reviews,
    ratings,
    itemsets,
    similarity,
    neighbourhood,
    factor_model,
    graph,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    f"stream_{name}" if module is streams else name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and not name.startswith("_")
}


@overwrites_output("output")
def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> JobResult:
    """Run the named query on the tables in ``data_dir`` and write the result to ``output``."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(QUERIES))}"
        )
    return JobResult(write_table(QUERIES[name](spark, data_dir), output))
