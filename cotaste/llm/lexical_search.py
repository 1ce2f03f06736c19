"""Top-k BM25 retrieval over a corpus for a set of query items, using integer arithmetic.

Items are processed in blocks of bounded size. For each block, one scan computes every document's
term frequencies for the block's vocabulary, from which the corpus statistics are derived. Each task
then runs a dual-tree search of the block against its own documents and emits only its top ``k`` per item.
Neither texts nor postings are shuffled, so frequent terms and duplicate texts do not cause skew.

A large corpus is searched in waves: batches of partitions that grow in size. Each task uses the k-th best
scores from earlier waves as thresholds, so it prunes from its first document and emits very few rows.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.llm.batches import (
    Words,
    count_codes_per_text,
    map_values,
    lengths_to_offsets,
    pack_bytes,
    unpack_bytes,
)
from cotaste.llm.columns import valid_utf8_text, expand_struct_fields
from cotaste.llm.dual_tree import DualTreeSearch, Vectors
from cotaste.plans.ordering import add_global_row_number, top_k
from cotaste.plans.scratch import store, store_with_metrics

N_RESULTS = 10
# Maximum text size of a broadcast block of items, excluding its longest item.
BLOCK_BYTES = 4 << 20
# Number of corpus partitions in the first wave, and the factor by which each later wave extends the range.
FIRST_WAVE_PARTS = 256
WAVE_GROWTH = 32

_COUNTS = "length bigint, terms array<int>, counts array<int>"
_HITS = "item_no bigint, doc_id bigint, score bigint"

# Terms consist of ASCII digits, ASCII letters and non-ASCII bytes. Only ASCII letters are lowercased.
_TERM_BYTES = {*(string.digits + string.ascii_letters).encode(), *range(128, 256)}
_FOLDED = np.frombuffer(
    bytes(b if b in _TERM_BYTES else ord(" ") for b in range(256)).lower(), np.uint8
)


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters, with k1 in tenths and b in hundredths.

    Let N be the number of documents with terms, L their total length in terms, and df a term's document frequency.
    The term's IDF weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``. A document of n terms has the length norm
    ``m = 100 - b + b n N div L``, and a term with frequency tf in it has the impact
    ``10^9 tf div (1000 tf + k1 m)``. The score is the sum of weight times impact over an item's terms,
    including repeats. Integer arithmetic makes it independent of summation order.
    """

    k1: int = 8
    b: int = 75

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 must not be negative, and b must be from 0 to 100.")


@dataclass(frozen=True)
class _Scorer:
    """BM25 as a dot product of term weights and impacts, given the corpus statistics."""

    constants: Bm25Params
    n_documents: int
    n_terms: int

    def weights(self, doc_freqs: np.ndarray) -> np.ndarray:
        return np.floor(
            1000 * np.log((2 * self.n_documents + 2) / (2 * doc_freqs + 1))
        ).astype(np.int64)

    def impacts(self, counts: pa.ListArray, lengths: np.ndarray) -> np.ndarray:
        k1, b = self.constants.k1, self.constants.b
        # Use Python ints: for a long document in a large corpus, the product overflows int64 before the division.
        norms = (
            100 - b + b * lengths.astype(object) * self.n_documents // self.n_terms
        ).astype(np.int64)
        term_freqs = counts.flatten().to_numpy().astype(np.int64)
        return (
            10**9
            * term_freqs
            // (1000 * term_freqs + k1 * np.repeat(norms, counts.value_lengths()))
        )


def _tokenize(texts: pa.Array) -> Words:
    data, offsets = unpack_bytes(texts)
    return Words.of(pack_bytes(_FOLDED.take(data), offsets).view(pa.large_string()))


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.StructArray:
    """Return a ``_COUNTS`` struct per text: its total term count and the frequencies of in-vocabulary terms."""
    words = _tokenize(texts)
    term_ids = (
        pc.index_in(words.distinct, vocabulary).fill_null(-1).to_numpy()[words.codes]
    )
    in_vocab = term_ids >= 0
    text_indices, terms, counts = count_codes_per_text(
        term_ids[in_vocab], lengths_to_offsets(in_vocab)[words.offsets]
    )
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (terms, counts)
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), *list_arrays], ["length", "terms", "counts"]
    )


def _build_vectors(
    terms: pa.ListArray, values: np.ndarray, doc_freq_ranks: np.ndarray
) -> Vectors:
    offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
    return Vectors(offsets, doc_freq_ranks[terms.flatten().to_numpy()], values)


def _search_wave(
    wave: DataFrame, block: Broadcast, floors: Broadcast, scorer: _Scorer, k: int
) -> DataFrame:
    """Return each task's top ``k`` documents per item that meet the score threshold, as ``_HITS`` rows."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_nos, query_arrays, doc_freq_ranks = block.value
        searcher = None
        for batch in filter(len, batches):
            searcher = searcher or DualTreeSearch(
                Vectors(**query_arrays), k, floors.value
            )
            impacts = scorer.impacts(batch["counts"], batch["length"].to_numpy())
            tie_breakers = [
                () if doc_id is None else (-doc_id,)
                for doc_id in batch["doc_id"].to_pylist()
            ]
            searcher.add(
                _build_vectors(batch["terms"], impacts, doc_freq_ranks), tie_breakers
            )
        results = searcher.results() if searcher else ()
        if hits := [
            (item_nos[index], -tie_breaker[0] if tie_breaker else None, score)
            for index, score, tie_breaker in results
        ]:
            columns = [
                pa.array(column, pa.int64()) for column in zip(*hits, strict=True)
            ]
            yield pa.record_batch(columns, ["item_no", "doc_id", "score"])

    return wave.filter("size(terms) > 0").mapInArrow(search_partition, _HITS)


def _iter_partition_batches(
    counted: DataFrame, n_partitions: int
) -> Iterator[DataFrame]:
    """Yield growing ``part`` ranges of a stored table. Each file holds one ``part``, so other files are skipped."""
    start, end = 0, FIRST_WAVE_PARTS
    while start < n_partitions:
        yield counted.filter(f"part >= {start} AND part < {end}").drop("part")
        start, end = end, end * WAVE_GROWTH


def _floors(top_hits: DataFrame | None, item_nos: list[int], k: int) -> np.ndarray:
    """Return the minimum score needed to enter each item's top ``k``. A tied score can still win on id."""
    floors = np.ones(len(item_nos), np.int64)
    if top_hits is not None:
        kth_hits = top_hits.filter(f"rank = {k}").select("item_no", "score").toArrow()
        floors[np.searchsorted(item_nos, kth_hits["item_no"].to_numpy())] = kth_hits[
            "score"
        ].to_numpy()
    return floors


def _search_block(
    docs: DataFrame, items: pa.Table, k: int, constants: Bm25Params
) -> DataFrame:
    """Return the top ``_HITS`` with their ``rank`` for a block of ``item_no, text`` rows.

    Items must be sorted by ascending ``item_no``, and every text must contain at least one term.
    """
    sc = docs.sparkSession.sparkContext
    texts = items["text"].combine_chunks()
    vocabulary = _tokenize(texts).distinct
    broadcast_vocab = sc.broadcast(vocabulary)
    counts = map_values(
        valid_utf8_text(),
        lambda batch: _count_terms(batch, broadcast_vocab.value),
        _COUNTS,
    )
    counted, metrics = store_with_metrics(
        expand_struct_fields(docs, "doc_id", counts).withColumn(
            "part", F.spark_partition_id()
        ),
        "count_if(length > 0) AS documents",
        "sum(length) AS terms",
        "coalesce(max(part), 0) + 1 AS parts",
    )
    scorer = _Scorer(constants, metrics["documents"], metrics["terms"])
    doc_freq_table = (
        counted.selectExpr("explode(terms) AS term").groupBy("term").count().toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()

    doc_freq_ranks = np.argsort(np.argsort(-doc_freqs, kind="stable"))
    _, terms, query_term_freqs = _count_terms(texts, vocabulary).flatten()
    weights = (
        scorer.weights(doc_freqs)[terms.flatten().to_numpy()]
        * query_term_freqs.flatten().to_numpy()
    )
    item_nos = items["item_no"].to_pylist()
    block = sc.broadcast(
        (item_nos, vars(_build_vectors(terms, weights, doc_freq_ranks)), doc_freq_ranks)
    )

    top_hits = None
    for wave in _iter_partition_batches(counted, metrics["parts"]):
        hits = _search_wave(
            wave, block, sc.broadcast(_floors(top_hits, item_nos, k)), scorer, k
        )
        hits = hits if top_hits is None else hits.union(top_hits.drop("rank"))
        top_hits = store(
            top_k(hits, ["item_no"], "score DESC, doc_id NULLS LAST", k, "rank")
        )
    return top_hits


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = N_RESULTS,
    constants: Bm25Params = Bm25Params(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for the top ``k`` documents per ``item_id, text`` row.

    A term is a maximal run of ASCII letters, digits and non-ASCII characters; only ASCII letters are
    lowercased. The result is exact. Ranks start at 1, ties are broken by ascending id with nulls
    last, and zero scores are omitted, so an item may have fewer than ``k`` rows.

    A null or empty text has no terms: such items produce no rows, and such documents are never retrieved
    and are excluded from the corpus statistics. Texts are not truncated. Every row is treated as a separate
    item or document, even if it is a duplicate or has a null id. Other columns are dropped, and either
    input may be empty. ``block_bytes`` controls the number of corpus scans and does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    items = items.select("item_id", valid_utf8_text().alias("text"))
    items, metrics = store_with_metrics(
        items.filter(F.col("text").rlike(r"[0-9A-Za-z[^\x00-\x7F]]")),
        "sum(octet_length(text)) AS bytes",
    )
    n_blocks = -(-(metrics["bytes"] or 0) // block_bytes)
    # Assign items round-robin, longest first, so block sizes differ by at most the longest item.
    items = add_global_row_number(
        items, "octet_length(text) DESC, item_id, text", "item_no"
    )
    rankings = [docs.sparkSession.createDataFrame([], f"{_HITS}, rank int").limit(0)]
    for block in range(n_blocks):
        block_items = (
            items.filter(f"item_no % {n_blocks} = {block}")
            .select("item_no", "text")
            .toArrow()
        )
        rankings.append(
            _search_block(docs, block_items.sort_by("item_no"), k, constants)
        )
    ranked = reduce(DataFrame.union, rankings).join(items.drop("text"), "item_no")
    return ranked.select("item_id", "rank", "doc_id", "score")
