"""Sample data and helpers for the corpus operator tests."""

import random
import tracemalloc

DOCS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "kept",
    "score",
    "rule",
    "length",
    "prefix",
    "digest",
    "row",
    "tag",
    "node",
    "row_key",
    "carried",
    "ids",
    "spans",
    "license",
    "good",
    "features",
    "host",
    "count",
    "_word",
    "_bits",
    "_salt",
    "dotted.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "It's 12,345.6 — they'd've said: «ÇA VA?»　\n\n  😀😀 é İß ΣΊΣΥΦΟΣ 漢字 \x00\x1c\x85 ",
    "<|endoftext|> a<|startoftext|>b <b>",
    "x" * 5000,
]


def generate_text(seed, n_words):
    """Generate random text with very few repeated words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )
    return " ".join(words)


def with_clashing_columns(docs):
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_dicts(result):
    """Collect the rows of a DataFrame as dictionaries."""
    return result.toArrow().to_pylist()


def by_id(result):
    """Index the rows of a DataFrame by ``doc_id``."""
    return {row["doc_id"]: row for row in collect_dicts(result)}


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
