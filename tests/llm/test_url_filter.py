"""Tests for URL rule matching against a worked example and brute force, with single and sharded indexes."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cotaste.llm import digest_index
from cotaste.llm.digest_index import DigestIndex
from cotaste.llm.url_filter import MAX_INDEX_BYTES, RULE_COLUMNS, classify_urls
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id bigint, url string"
parametrize_index_sharding = pytest.mark.parametrize(
    "max_index_bytes", [MAX_INDEX_BYTES, 200], ids=["whole", "sharded"]
)


@parametrize_index_sharding
def test_handles_edge_case_urls_and_rules(frame, max_index_bytes):
    rules = [
        ("com", "/", "allow"),
        ("Example.com", "/en/", "block"),
        ("www.example.com", "/en/", "allow"),
    ]
    rules += [("org", None, "allow"), ("org", "", "block"), ("org", "", "block")]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("net", "/", None),
        ("net", "x", "block"),
    ]
    long_host = "a." * 20_000 + "com"
    expected = {
        "HTTP://Blog.EXAMPLE.com/en/A?b#c": (
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://a.org/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://É.org#x/y": ("É.org", "", "org", "block"),
        "http://a.net/x\n": ("a.net", "/x\n", None, "allow"),
        f"http://{long_host}/": (long_host, "/", "com/", "allow"),
        "example.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [*enumerate(expected), (None, "://É.org#x/y"), (None, "://É.org#x/y")]
    classified_df = classify_urls(
        with_clashing_columns(frame(PAGES_SCHEMA, pages)),
        frame(RULE_COLUMNS, rules),
        "allow",
        max_index_bytes,
    )
    assert_rows_equal(
        classified_df, [(page_id, *expected[url]) for page_id, url in pages]
    )


@parametrize_index_sharding
def test_selects_longest_rule_and_breaks_ties_by_host_length(
    frame, as_if_large, max_index_bytes
):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("/é😀", k=rng.randint(0, 3)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(80)
    }
    url_parts = [generate_host_and_path() for _ in range(400)] + [("a.a", "//")] * 200
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                0,
                host,
                path,
                best_rule and "".join(best_rule),
                rules.get(best_rule, "block"),
            )
        )
    pages_df = frame(
        PAGES_SCHEMA, [(0, f"ftp://{host}{path}") for host, path in url_parts]
    )
    rules_df = frame(
        RULE_COLUMNS, [(*rule, verdict) for rule, verdict in rules.items()]
    )
    assert_rows_equal(
        classify_urls(pages_df, rules_df, "block", max_index_bytes), expected
    )


def test_handles_empty_pages_or_rules(frame):
    pages_df = frame(PAGES_SCHEMA, [(1, "http://a/")])
    rules_df = frame(RULE_COLUMNS, [("a", "/", "block")])
    assert_rows_equal(
        classify_urls(pages_df, frame(RULE_COLUMNS, [])), [(1, "a", "/", None, "allow")]
    )
    assert_rows_equal(classify_urls(frame(PAGES_SCHEMA, []), rules_df), [])


def test_resolves_hash_collisions_by_comparing_stored_keys(monkeypatch, tmp_path):
    monkeypatch.setattr(
        digest_index,
        "digests",
        lambda keys: np.uint64(list(map(len, keys.to_pylist()))),
    )
    (tmp_path / "index").write_bytes(
        DigestIndex.of(pa.table({"key": [b"ab", b"x", b"cd", b"ef"]})).file()
    )
    index = DigestIndex.mapped(str(tmp_path / "index"))
    positions, entries = index.find(
        pa.array([b"ef", b"ab", b"x", b"zz", b"", b"longer"])
    )
    assert positions.tolist() == [0, 1, 2] and entries["key"].to_pylist() == [
        b"ef",
        b"ab",
        b"x",
    ]


def test_hot_key_lookups_are_spread_across_partitions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(digest_index, "PROBES_AT_ONCE", 100)
    probes_df = spark.range(3000).selectExpr(
        "id", "binary(string(if(id < 2000, 0, id))) AS key"
    )
    entries_df = spark.range(0, 3000, 50).selectExpr(
        "binary(string(id)) AS key", "id AS value"
    )
    matched_df = digest_index.lookup_sharded_index(
        probes_df, entries_df, n_shards=5
    ).drop("key")
    assert_rows_equal(
        matched_df,
        [(i, 0) for i in range(2000)] + [(i, i) for i in range(2000, 3000, 50)],
    )
    assert (
        matched_df.selectExpr("spark_partition_id()", "value")
        .filter("value = 0")
        .distinct()
        .count()
        == 3
    )
