"""Similarity self-join of a corpus on the Jaccard similarity of word shingles.

Words are split on spaces, tabs and line breaks, and are compared without normalisation.
A text shorter than the shingle size forms a single shingle, so all texts without words match each other.

Documents with identical shingle sets are collapsed into one *node*. Candidate nodes are grouped
into tiles of bounded size, where pairs are pruned by MinHash and the remainder verified exactly.
There are no false positives, and the false negative rate per link is roughly the tolerance.
Only candidate texts are shuffled, each a bounded number of times: members of a dense bucket that
would need many tiles are instead compared by their differences from a consensus.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.llm.batches import map_values
from cotaste.llm.bayes_minhash import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    exact_similarities,
    sketch_texts,
)
from cotaste.llm.candidate_tiles import (
    TEXTS_PER_BLOCK,
    TEXT_LOAD_SQL,
    assign_candidate_pools,
)
from cotaste.llm.columns import valid_utf8_text, text_or_empty
from cotaste.llm.crowd_profiles import DenseBucketLinker, assign_families
from cotaste.llm.sieve import BloomFilter
from cotaste.llm.tile_comparison import SMALL_POOL_BLOCKS, SimilarityFn, TileComparison
from cotaste.operators.graph.components import connected_components
from cotaste.plans.scratch import store, store_with_count, store_with_metrics
from cotaste.plans.skew import lookup_join


def _select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns plus a ``row_key`` that identifies a row across scans, even if ids are not unique."""
    row_key = F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64(text_or_empty()))
    )
    return docs.select(row_key.alias("row_key"), *columns)


def _sketch_rows(docs: DataFrame, n_words: int) -> DataFrame:
    sketch = map_values(
        valid_utf8_text(), lambda texts: sketch_texts(texts, n_words), SKETCH_SCHEMA
    )
    rows = _select_with_row_key(
        docs,
        "doc_id",
        F.octet_length(text_or_empty()).alias("n_bytes"),
        sketch.alias("sketch"),
    )
    return rows.selectExpr(
        "doc_id",
        "row_key",
        "monotonically_increasing_id() AS tag",
        "n_bytes",
        "sketch.*",
    )


def _nodes(rows: DataFrame) -> DataFrame:
    """Return one row per shingle set, represented by its first document, whose tag becomes the node id."""
    representative = "struct(doc_id IS NULL AS unnamed, doc_id, row_key, tag AS node, n_bytes, signature)"
    nodes = rows.groupBy("set_key").agg(
        F.expr("count(*) AS n_rows"), F.expr(f"min({representative}) AS first")
    )
    return nodes.select("set_key", "n_rows", "first.*")


def _make_text_verifier(n_words: int, tile: pa.Table) -> SimilarityFn:
    return partial(exact_similarities, tile["text"].combine_chunks(), n_words=n_words)


class JaccardJoin:
    """Sketch a corpus and generate candidates, from which near-duplicate pairs and clusters are derived.

    ``block_texts`` controls how the work is partitioned and does not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        block_texts: int = TEXTS_PER_BLOCK,
    ):
        self._docs = docs
        self._rows = store(_sketch_rows(docs, similarity.n_words))
        self._nodes = store(_nodes(self._rows))
        is_dense = F.expr(f"crowd * {TEXT_LOAD_SQL} > {block_texts}")
        self._seats, metrics = store_with_metrics(
            assign_candidate_pools(self._nodes, similarity).withColumn(
                "crowded", is_dense
            ),
            "count(*) AS all",
            f"coalesce(sum({TEXT_LOAD_SQL} * int(crowded)), 0) AS crowded_load",
        )
        self._crowds = None
        if metrics["crowded_load"] > SMALL_POOL_BLOCKS * block_texts:
            families, n_members = store_with_count(assign_families(self._seats))
            members = families.join(
                self._contents(families, n_members).drop("node"), "row_key"
            )
            self._crowds = DenseBucketLinker(members, similarity, block_texts)
            self._seats = self._seats.filter("NOT crowded")
        contents = self._contents(self._seats, metrics["all"])
        self._tiles = TileComparison(
            similarity,
            block_texts,
            fill=lambda tiles: tiles.join(contents, "row_key").drop("row_key"),
            verifier=partial(_make_text_verifier, similarity.n_words),
        )

    def _contents(self, candidates: DataFrame, n_candidates: int) -> DataFrame:
        """Return ``row_key, node, n_rows, signature, text`` for the candidates, plus Bloom filter false positives."""
        candidate_filter = BloomFilter(candidates.select("row_key"), n_candidates)
        nodes, _ = candidate_filter.split(
            self._nodes.select("row_key", "node", "n_rows", "signature"), "row_key"
        )
        texts, _ = candidate_filter.split(
            _select_with_row_key(self._docs, "text"), "row_key"
        )
        return nodes.join(
            texts.withColumn("text", valid_utf8_text()).dropDuplicates(["row_key"]),
            "row_key",
        )

    def _links(self, counted: bool) -> DataFrame:
        links = (self._tiles.counted_links if counted else self._tiles.spanning_links)(
            self._seats
        )
        return links.union(self._crowds.links(counted)) if self._crowds else links

    def _classify(self, links: DataFrame) -> DataFrame:
        """Return every row with its cluster's ``leader`` and ``class_size``; both are null for singletons."""
        link_counts = links.groupBy(F.col("src").alias("vertex")).agg(
            F.expr("sum(n_links) AS n_links")
        )
        components = (
            connected_components(links)
            .join(link_counts, "vertex")
            .withColumnRenamed("vertex", "node")
        )
        nodes = self._nodes.join(components, "node", "left").filter(
            "n_rows > 1 OR component IS NOT NULL"
        )
        nodes = nodes.selectExpr(
            "set_key",
            "n_rows",
            "struct(unnamed, doc_id, row_key, node) AS first",
            "coalesce(component, node) AS component",
            "coalesce(n_links, 0) + n_rows - 1 AS n_links",
        )
        nodes = store(nodes)
        clusters = nodes.groupBy("component").agg(
            F.expr("min(first) AS leader"), F.expr("sum(n_rows) AS class_size")
        )
        nodes = store(lookup_join(nodes, {"component": clusters}))
        return lookup_join(
            self._rows.select("doc_id", "row_key", "tag", "set_key"),
            {"set_key": nodes},
            "left",
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id, class_id, n_links, class_size, same_as, kept`` for every document.

        ``n_links`` counts the other documents that meet the similarity threshold, including duplicates.
        A class is a connected component of these links, and ``class_id`` is its smallest id. ``same_as``
        is the smallest id with an identical shingle set. One row per class is ``kept``: the one with the
        smallest id (nulls last), or an arbitrary copy if that row is duplicated.

        Counting takes linear time for minor edits of one text and for pages that share a template. Texts
        with larger, distinct differences from their dense bucket are compared with all of its members.
        """
        return self._classify(self._links(counted=True)).selectExpr(
            "doc_id",
            "coalesce(leader.doc_id, doc_id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(class_size, 1) AS class_size",
            "coalesce(first.doc_id, doc_id) AS same_as",
            "coalesce(leader.node = tag, true) AS kept",
        )

    def pairs(self) -> DataFrame:
        """Return ``id_a, id_b, similarity`` for all links between distinct ``same_as`` documents.

        The output has one row per link and can be large; ``classes`` avoids materialising every pair.
        """
        pairs = self._tiles.pairs(self._seats)
        pairs = store(pairs.union(self._crowds.pairs()) if self._crowds else pairs)
        id_lookups = {
            side: self._nodes.selectExpr(f"node AS {side}", f"doc_id AS {side}_id")
            for side in ("src", "dst")
        }
        larger_id_expr = "if(src_id IS NULL OR dst_id IS NULL, NULL, greatest(src_id, dst_id)) AS id_b"
        return lookup_join(pairs, id_lookups).selectExpr(
            "least(src_id, dst_id) AS id_a", larger_id_expr, "similarity"
        )

    def survivors(self) -> DataFrame:
        """Deduplicate to the rows that ``classes`` marks as ``kept``, with all columns, without counting links."""
        clustered = self._classify(self._links(counted=False)).filter(
            "leader IS NOT NULL"
        )
        is_leader = F.expr("any(leader.node = tag) AS kept")
        keep_flags, n_flags = store_with_count(
            clustered.groupBy("row_key").agg(is_leader)
        )
        rows = _select_with_row_key(self._docs, F.struct("*").alias("row"))
        candidates, singletons = BloomFilter(
            keep_flags.select("row_key"), n_flags
        ).split(rows, "row_key")
        deduplicated = candidates.dropDuplicates(["row_key"]).join(
            keep_flags.filter("NOT kept"), "row_key", "left_anti"
        )
        return deduplicated.union(singletons).select("row.*")
