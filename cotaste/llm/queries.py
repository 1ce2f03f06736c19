"""Predefined ``(spark, data_dir)`` queries that run each corpus operator on a full table."""

from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.llm.batches import limit_arrow_batch_size
from cotaste.llm.byte_bpe import decode_token_ids, encode_documents
from cotaste.llm.columns import held_out, text_or_empty
from cotaste.llm.exact_dedup import find_exact_duplicates
from cotaste.llm.jaccard_join import JaccardJoin
from cotaste.llm.language_id import fit_language_model, identify_languages
from cotaste.llm.lexical_search import rank_documents
from cotaste.llm.license_scan import scan_licenses, standard_license_digests
from cotaste.llm.list_digests import compute_list_digests
from cotaste.llm.mixing import Mixture, assign_cyclic_weights
from cotaste.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from cotaste.llm.prefix_trie import PrefixTrie
from cotaste.llm.quality_classifier import fit_quality_model, score_quality
from cotaste.llm.quality_rules import apply_rules, learn_rules
from cotaste.llm.secret_scan import STRONG_KINDS, scan_secrets
from cotaste.llm.url_filter import classify_urls
from cotaste.plans.scratch import frees_intermediates, store
from cotaste.plans.sizing import repartition_small_scan
from cotaste.plans.skew import lookup_join
from cotaste.queries.tables import get_table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    {"host": "com", "path": "/", "verdict": "allow"},
    {"host": "example.com", "path": "/en/", "verdict": "block"},
    {"host": "www.example.com", "path": "/en/", "verdict": "allow"},
    {"host": "net", "path": "/es/", "verdict": "block"},
    {"host": "net", "path": "/fr/", "verdict": "block"},
)


def corpus_query(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query entry point to call ``limit_arrow_batch_size`` and free unused intermediate tables."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        limit_arrow_batch_size(spark)
        return query(spark, *args, **kwargs)

    return frees_intermediates(wrapper)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole corpus."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the turns of all conversations."""
    return spark.read.parquet(get_table_path(data_dir, "conversations"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents that are not held out."""
    return spark.read.parquet(get_table_path(data_dir, "labels")).filter(~held_out())


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign every document piece to a sequence, replacing its token ids with a checksum."""
    pieces = split_into_pieces(docs, TOKENIZER_FILE, END_OF_DOCUMENT_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def assemble_planned_sequences(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Re-tokenise the documents and assemble the sequences planned by ``build_packing_plan``."""
    join_key_expr = "struct(doc_id, piece, length, ids_crc32) AS name"
    pieces = split_into_pieces(docs, TOKENIZER_FILE, END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    token_ids = store(pieces.selectExpr(join_key_expr, "ids").dropDuplicates(["name"]))
    return assemble_sequences(
        lookup_join(plan.selectExpr("*", join_key_expr), {"name": token_ids})
    )


def build_trie_report(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return each ``PrefixTrie`` node with ``ends_sha256``, a digest of the conversation ids ending there."""
    trie = PrefixTrie(turns, conv_ids)
    node_key = ["conv_id", "depth"]
    nodes = trie.nodes()
    digests = compute_list_digests(
        trie.ends().filter("n_convs > 1"), node_key, "member"
    )
    shared_nodes = nodes.filter("n_convs > 1").join(digests, node_key, "left")
    unshared_nodes = nodes.filter("n_convs = 1").selectExpr(
        "*", "if(n_ends = 1, sha2(string(conv_id), 256), NULL)"
    )
    digest_expr = "coalesce(sha256, sha2('', 256)) AS ends_sha256"
    return shared_nodes.union(unshared_nodes).selectExpr(
        "* EXCEPT (n_ends, sha256)", digest_expr
    )


@corpus_query
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL; unmatched pages are allowed."""
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    return classify_urls(spark.read.parquet(get_table_path(data_dir, "pages")), rules)


@corpus_query
def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, along with its text's SHA-256."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    return find_exact_duplicates(docs, carry=["text_sha256"])


@corpus_query
def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and keep or reject it using fixed and learned rules."""
    docs = read_documents(spark, data_dir)
    evaluated = apply_rules(
        repartition_small_scan(docs),
        learn_rules(docs, read_training_labels(spark, data_dir)),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


@corpus_query
def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return JaccardJoin(
        repartition_small_scan(read_documents(spark, data_dir))
    ).classes()


@corpus_query
def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the licences that every document is or contains; "All rights reserved" counts only alone."""
    return scan_licenses(
        repartition_small_scan(read_documents(spark, data_dir)),
        standard_license_digests(spark),
    ).selectExpr(
        "doc_id",
        "bigint(size(licenses)) AS n_licenses",
        "array_join(licenses, ',') AS licenses",
        "license AS whole_text_license",
        "canonical_sha256",
    )


@corpus_query
def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, it -> concat_ws(':', it.kind, it.start, it.end)), ',')"

    count_exprs = [
        f"bigint(size(filter(spans, it -> it.kind = '{kind}'))) AS n_{kind}"
        for kind in STRONG_KINDS
    ]
    strong_spans_expr = format_spans(f"filter(spans, it -> it.kind IN {STRONG_KINDS})")
    return scan_secrets(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({strong_spans_expr}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


@corpus_query
def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    return encode_documents(
        repartition_small_scan(read_documents(spark, data_dir)), RANK_FILE
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_token_ids(spark, "ids", RANK_FILE), 256).alias("decoded_sha256"),
    )


@corpus_query
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        repartition_small_scan(docs), fit_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


@corpus_query
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels that are not held out."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(
        repartition_small_scan(docs),
        fit_quality_model(docs, read_training_labels(spark, data_dir)),
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


@corpus_query
def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into 4,096-token sequences, heuristically minimising the sequence count."""
    return build_packing_plan(repartition_small_scan(read_documents(spark, data_dir)))


@corpus_query
def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents per benchmark item, to detect benchmark contamination."""
    items = spark.read.parquet(get_table_path(data_dir, "benchmark"))
    return rank_documents(
        repartition_small_scan(read_documents(spark, data_dir)), items
    )


@corpus_query
def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, the conversations sharing it and the number of words saved."""
    return build_trie_report(read_conversations(spark, data_dir))


@corpus_query
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mixture with cyclic source weights 5, 2 and 1."""
    docs = read_documents(spark, data_dir)
    return Mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()
