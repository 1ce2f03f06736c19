"""URL filtering with host and path allow/block rules.

The rules are compiled into a sorted digest index that every executor memory-maps, so pages are
classified without a shuffle. Each domain suffix of a URL is looked up first. For domains that have
rules, the path prefixes with the same lengths as those rules are looked up next.
An index that is too large to distribute is sharded, and lookups are routed to their shards.
"""

import string
import uuid

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.llm.batches import (
    map_values,
    lengths_to_offsets,
    segment_ids,
    pack_bytes,
    segment_positions,
    unpack_bytes,
)
from cotaste.llm.digest_index import DigestIndex, lookup_sharded_index
from cotaste.plans.scratch import get_application_dir, store, store_with_metrics
from cotaste.plans.skew import lookup_join
from cotaste.sources.filesystem import HadoopPath, join_path

RULE_COLUMNS = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

# About three million rules. A larger index is sharded instead of being sent to every executor.
MAX_INDEX_BYTES = 256 << 20
# Every core may hold a shard in memory, so the size limit per shard is divided by this factor.
SHARDS_PER_INDEX = 8
# Upper bound on the size of an index entry, excluding its key.
ENTRY_BYTES = 32


def _lower_ascii(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.selectExpr(
        f"{_lower_ascii('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )
    valid_rules = normalized.filter(
        f"host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/') AND verdict IN {VERDICTS}"
    )
    return valid_rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Build index entries: ``verdict, precedence`` per rule, and path ``lengths`` in bytes per host."""
    host_entries = rules.selectExpr(
        "binary(host) AS key", "octet_length(path) AS length"
    )
    precedence = (
        "shiftleft(bigint(length(host || path)), 32) + length(host) AS precedence"
    )
    rule_entries = rules.selectExpr(
        "binary(host || path) AS key", "verdict", precedence
    )
    agg_exprs = (
        "max(verdict) AS verdict",
        "max(precedence) AS precedence",
        "collect_set(length) AS lengths",
    )
    return (
        host_entries.unionByName(rule_entries, allowMissingColumns=True)
        .groupBy("key")
        .agg(*map(F.expr, agg_exprs))
    )


def _distribute_index(entries: DataFrame) -> str:
    """Write the index, distribute it to every executor and return its file name."""
    spark = entries.sparkSession
    file_name = f"url-rules-{uuid.uuid4().hex}.arrow"
    # Executors added later also fetch the file, so it must exist for the lifetime of the application.
    index_path = HadoopPath(spark, join_path(get_application_dir(spark), file_name))
    index_path.write(DigestIndex.of(entries.toArrow()).file())
    spark.sparkContext.addFile(index_path.uri())
    return file_name


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    lengths = ends - starts
    return pack_bytes(
        data[np.repeat(starts, lengths) + segment_positions(lengths)],
        lengths_to_offsets(lengths),
    )


def _find_longest_matches(
    index: DigestIndex, urls: pa.Array, max_labels: int
) -> pa.Array:
    """Return the ``key, verdict`` of the longest match for each URL, given as concatenated host and path."""
    data, offsets = unpack_bytes(urls)
    slashes, dots = (
        np.append(np.flatnonzero(data == ord(delimiter)), len(data))
        for delimiter in "/."
    )
    host_ends = np.minimum(slashes[np.searchsorted(slashes, offsets[:-1])], offsets[1:])
    # Domain suffixes start after each dot, from right to left; the final suffix is the full host.
    first_dots = np.searchsorted(dots, offsets[:-1])
    end_dots = np.searchsorted(dots, host_ends)
    n_domains = np.minimum(end_dots - first_dots + 1, max_labels)
    url_idx = segment_ids(n_domains)
    dot_idx = end_dots[url_idx] - 1 - segment_positions(n_domains)
    starts = np.where(
        dot_idx >= first_dots[url_idx], dots[dot_idx] + 1, offsets[url_idx]
    )

    host_hits, hosts = index.find(_slice_bytes(data, starts, host_ends[url_idx]))
    host_hits = np.repeat(host_hits, hosts["lengths"].value_lengths())
    url_idx = url_idx[host_hits]
    starts = starts[host_hits]
    ends = np.minimum(
        host_ends[url_idx] + hosts["lengths"].flatten().to_numpy(), offsets[url_idx + 1]
    )
    rule_hits, rules = index.find(_slice_bytes(data, starts, ends))

    order = np.argsort(-rules["precedence"].fill_null(0).to_numpy(), kind="stable")
    matched_url_idx, first_idx = np.unique(url_idx[rule_hits[order]], return_index=True)
    best_rule_idx = np.full(len(urls), -1)
    best_rule_idx[matched_url_idx] = order[first_idx]
    rules = rules.take(pa.array(best_rule_idx, mask=best_rule_idx < 0))
    return pa.StructArray.from_arrays(
        [rules["key"], rules["verdict"]], ["key", "verdict"]
    )


def _match_rules_in_memory(
    urls: DataFrame, entries: DataFrame, max_labels: int
) -> DataFrame:
    file_name = _distribute_index(entries)

    def match_batch(batch: pa.Array) -> pa.Array:
        return _find_longest_matches(
            DigestIndex.mapped(SparkFiles.get(file_name)), batch, max_labels
        )

    return urls.withColumn(
        "fit",
        map_values(F.expr("host || path"), match_batch, "key binary, verdict string"),
    )


def _match_rules_sharded(
    urls: DataFrame, entries: DataFrame, max_labels: int, n_shards: int
) -> DataFrame:
    domains = f"transform(sequence(1, {max_labels}), n -> binary(substring_index(host, '.', -n)))"
    distinct_urls = urls.select("host", "path").distinct()
    probes = distinct_urls.selectExpr("*", f"explode(array_distinct({domains})) AS key")
    host_matches = lookup_sharded_index(
        probes, entries.filter("size(lengths) > 0").select("key", "lengths"), n_shards
    )
    prefixes = "array_distinct(transform(lengths, n -> key || left(binary(path), n)))"
    probes = host_matches.selectExpr("host", "path", f"explode({prefixes}) AS key")
    rule_matches = lookup_sharded_index(
        probes, entries.filter("verdict IS NOT NULL").drop("lengths"), n_shards
    )
    longest_match = F.expr("max_by(struct(key, verdict), precedence) AS fit")
    return lookup_join(
        urls,
        {
            ("host", "path"): store(
                rule_matches.groupBy("host", "path").agg(longest_match)
            )
        },
        "left",
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every ``page_id, url`` row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has columns ``host, path, verdict``. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path, and is reported as its concatenated host and path. The longest match
    wins, with ties broken by the longer host. If nothing matches, ``rule`` is null and the verdict is
    ``default``. A rule listed as both allow and block blocks. A null path is treated as empty. Rules are
    ignored unless they have a bare host, an empty or absolute path and a valid verdict.

    Duplicate pages and null ids are classified like any other row, extra columns are dropped, and either
    input may be empty. ``max_index_bytes`` affects only the execution strategy, not the result.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    rules, metrics = store_with_metrics(
        _filter_valid_rules(rules),
        f"coalesce(sum(2 * ({ENTRY_BYTES} + octet_length(host)) + octet_length(path)), 0) AS n_bytes",
        "coalesce(max(size(split(host, '[.]'))), 1) AS max_labels",
    )
    url = "make_valid_utf8(coalesce(string(url), ''))"
    parsed_urls = pages.selectExpr(
        "page_id",
        _lower_ascii(f"regexp_extract({url}, '://([^/?#]*)', 1)") + " AS host",
        f"regexp_extract({url}, '://[^/?#]*([^?#]*)', 1) AS path",
    )
    if metrics["n_bytes"] <= max_index_bytes:
        matched = _match_rules_in_memory(
            parsed_urls, _build_index_entries(rules), metrics["max_labels"]
        )
    else:
        n_shards = SHARDS_PER_INDEX * metrics["n_bytes"] // max(max_index_bytes, 1)
        matched = _match_rules_sharded(
            parsed_urls,
            store(_build_index_entries(rules)),
            metrics["max_labels"],
            n_shards,
        )
    rule = "if(fit.verdict IS NULL, NULL, string(fit.key))"
    verdict = f"coalesce(fit.verdict, '{default}')"
    return matched.selectExpr(
        "page_id", "host", "path", f"{rule} AS rule", f"{verdict} AS verdict"
    )
