"""Frequent itemset mining job."""

from pyspark.sql import SparkSession

from cotaste.jobs.outputs import overwrites_output
from cotaste.jobs.result import JobResult
from cotaste.operators import baskets, itemsets
from cotaste.plans.scratch import store
from cotaste.sources.readers import read_basket_pairs
from cotaste.sources.writers import write_itemsets


@overwrites_output("output")
def frequent_itemsets(
    spark: SparkSession,
    case: int,
    pairs_path: str,
    support: int,
    output: str,
    one_per_line: bool = False,
) -> JobResult:
    """Write all itemsets of products (case 1) or users (case 2) that meet the minimum support count."""
    baskets.validate_case(case)
    baskets_df = store(
        baskets.build_baskets(read_basket_pairs(spark, pairs_path), case)
    )
    itemsets_df = store(itemsets.frequent_itemsets(baskets_df, support))
    write_itemsets(itemsets_df, output, one_per_line)
    return JobResult(itemsets_df)
