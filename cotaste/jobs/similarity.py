"""Jobs that find and write similar item pairs."""

from pyspark.sql import DataFrame, SparkSession

from cotaste.jobs.outputs import overwrites_output
from cotaste.jobs.result import JobResult
from cotaste.operators import similarity
from cotaste.operators.evaluation import pair_precision_recall
from cotaste.operators.similarity import DEFAULT_THRESHOLD
from cotaste.plans.scratch import store
from cotaste.sources.readers import read_item_pairs, read_ratings
from cotaste.sources.writers import write_scored_pairs, write_table

EXACT_SEARCH_FUNCTIONS = {
    "jaccard": similarity.exact_jaccard_pairs,
    "cosine": similarity.exact_cosine_pairs,
}


def _publish_pairs(
    pairs_df: DataFrame, output: str, truth_path: str | None
) -> JobResult:
    pairs_df = store(pairs_df.select("id_a", "id_b", "similarity"))
    write_scored_pairs(pairs_df, output)
    if truth_path is None:
        return JobResult(pairs_df)
    metrics_df = pair_precision_recall(
        pairs_df, read_item_pairs(pairs_df.sparkSession, truth_path)
    )
    return JobResult(pairs_df, metrics_df.first().asDict())


@overwrites_output("output")
def similar_items_jaccard(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    truth_path: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> JobResult:
    """Write similar pairs found by two fixed MinHash functions, and evaluate against ground truth if given."""
    pairs_df = similarity.similar_items_jaccard(
        read_ratings(spark, ratings_path), threshold
    )
    return _publish_pairs(pairs_df, output, truth_path)


@overwrites_output("output")
def similar_items_cosine(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    truth_path: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> JobResult:
    """Write similar pairs found by approximate cosine search, and evaluate against ground truth if given."""
    pairs_df = similarity.similar_items_cosine(
        read_ratings(spark, ratings_path), threshold
    )
    return _publish_pairs(pairs_df, output, truth_path)


@overwrites_output("output")
def score_item_pairs(
    spark: SparkSession, ratings_path: str, pairs_path: str, output: str
) -> JobResult:
    """Compute the exact Jaccard similarity of the user sets of each input item pair and write it to a table."""
    input_dfs = read_ratings(spark, ratings_path), read_item_pairs(spark, pairs_path)
    return JobResult(write_table(similarity.jaccard_similarity(*input_dfs), output))


@overwrites_output("output")
def exact_similar_items(
    spark: SparkSession,
    measure: str,
    ratings_path: str,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> JobResult:
    """Write all pairs that meet the ``jaccard`` or ``cosine`` similarity threshold as a ground truth file."""
    if measure not in EXACT_SEARCH_FUNCTIONS:
        raise ValueError(
            f"measure must be one of {sorted(EXACT_SEARCH_FUNCTIONS)}, not {measure!r}"
        )
    pairs_df = store(
        EXACT_SEARCH_FUNCTIONS[measure](read_ratings(spark, ratings_path), threshold)
    )
    write_scored_pairs(pairs_df.select("id_a", "id_b"), output)
    return JobResult(pairs_df)
