"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the documents output by the previous stage, and the table directory.
All stages except the last preserve their input columns, regardless of column names or null values.
Every stage processes texts of any length without truncation and returns empty output for empty input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.llm.exact_dedup import drop_exact_duplicates
from cotaste.llm.jaccard_join import JaccardJoin
from cotaste.llm.quality_classifier import drop_low_quality, fit_quality_model
from cotaste.llm.queries import (
    corpus_query,
    build_packing_plan,
    assemble_planned_sequences,
    read_documents,
    read_training_labels,
)
from cotaste.llm.secret_scan import redact_secrets
from cotaste.plans.scratch import (
    frees_intermediates,
    scratch_path,
    scratch_scope,
    store,
)
from cotaste.plans.sizing import repartition_small_scan
from cotaste.queries.tables import get_table_path
from cotaste.sources.writers import require_safe_overwrite, write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@corpus_query
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter out low-quality documents.

    Only the text is scored (null is treated as empty), so duplicate rows are kept or dropped together.
    A score equal to the threshold passes. If there are no labelled documents, no rows are dropped.
    """
    return drop_low_quality(
        repartition_small_scan(docs),
        fit_quality_model(docs, read_training_labels(spark, sf_dir)),
    )


@corpus_query
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id.

    Null text is treated as empty, null ids sort lowest, and duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


@corpus_query
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Texts are linked when their five-word shingles have a Jaccard similarity of at least 0.8. All texts
    with no words, including nulls, form one cluster. Null ids sort highest, and duplicate rows are
    reduced to one.
    """
    return JaccardJoin(docs).survivors()


@corpus_query
def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` if the column exists.

    All rows are preserved, including duplicates. Null text and null ``n_chars`` values remain null.
    """
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn(
        "n_chars",
        F.when(F.col("n_chars").isNotNull(), F.coalesce(text_length, "n_chars")),
    )


@corpus_query
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a 4,096-token sequence.

    Null or empty text yields only the end-of-document token. Duplicate rows and rows with null ids are
    each packed separately. Extra input columns are dropped.
    """
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scan", redact_credentials),
    ("best_fit_packing", pack_sequences),
]


@frees_intermediates
def _run_stages(spark: SparkSession, stages: Sequence[Stage], sf_dir: str) -> DataFrame:
    """Materialise each stage's output, then free its intermediate tables and the previous output."""
    if not stages:
        return read_documents(spark, sf_dir)
    return store(stages[-1](spark, _run_stages(spark, stages[:-1], sf_dir), sf_dir))


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet, and return the packing plan.

    Produces the two tables that ``build_sequences`` reads: the cleaned ``documents`` and the ``plan``.
    If ``output`` is omitted, they are kept in the shared scratch directory until the application exits.
    """
    *filter_stages, redact_stage, pack_stage = (stage for _, stage in STAGES)
    output = output or scratch_path(spark)
    cleaned_path = get_table_path(output, "documents")
    plan_path = get_table_path(output, "plan")
    require_safe_overwrite(spark, cleaned_path)
    require_safe_overwrite(spark, plan_path)
    with scratch_scope(spark):
        cleaned_df = write_table(
            redact_stage(spark, _run_stages(spark, filter_stages, sf_dir), sf_dir),
            cleaned_path,
        )
    with scratch_scope(spark):
        return write_table(pack_stage(spark, cleaned_df, sf_dir), plan_path)


@corpus_query
def build_sequences(spark: SparkSession, output: str) -> DataFrame:
    """Build ``sequence_id, ids, doc_ids, offsets`` from the two tables that ``run`` wrote to ``output``."""
    return assemble_planned_sequences(
        read_documents(spark, output),
        spark.read.parquet(get_table_path(output, "plan")),
    )
