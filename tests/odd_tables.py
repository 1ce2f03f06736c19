"""Small test tables of edge-case rows. All data is synthetic, and much of it is deliberately malformed."""

import json
import random
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from cotaste.queries.tables import get_table_path

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
SCHEMAS = {
    "ratings": {
        "line_id": "int64",
        "user_id": "int64",
        "item_id": "int64",
        "rating": "double",
    },
    "holdout_ratings": {"user_id": "int64", "item_id": "int64", "rating": "double"},
    "item_pairs": {"id_a": "int64", "id_b": "int64", "score": "double"},
    "rating_lines": {"line_id": "int64", "file_name": "string", "line": "string"},
    "review_lines": {"line_id": "int64", "line": "string"},
    "product_lines": {"line_id": "int64", "line": "string"},
    "basket_pairs": {"user_id": "string", "item_id": "string"},
    "candidate_sets": {"set_id": "int64", "item_ids": pa.list_(pa.string())},
    "posts": {
        "post_id": "int64",
        "received_at": _TIMESTAMP_TYPE,
        "posted_at": _TIMESTAMP_TYPE,
        "post_text": "string",
    },
    "visitor_lines": {
        "line_id": "int64",
        "received_at": _TIMESTAMP_TYPE,
        "line": "string",
    },
    "track_terms": {"term": "string"},
}

_EXTREME_IDS = [-(2**63), -1, 0, 2**31, 2**53 + 1, 2**63 - 1]
_EDGE_CASE_STRING_IDS = [
    "9",
    "10",
    "010",
    " 9",
    "a",
    "A",
    "é",
    "￮",
    "😀",
    "x'y",
    "p,q",
    "b)",
]
_MALFORMED_JSON = [
    "",
    "  ",
    "null",
    "[]",
    '[{"asin": "a"}]',
    '{"asin": "a"',
    '{"asin": "a"} x',
    "{}{}",
]


def write_tables(output_dir, rows_by_table):
    """Write the given tables as Parquet files and return the output directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in rows_by_table.items():
        records = [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])),
            get_table_path(output_dir, name),
        )
    return str(output_dir)


def _number_and_shuffle(rows, rng):
    numbered = [(3 * i - 20, *row) for i, row in enumerate(rows)]
    return rng.sample(numbered, len(numbered))


def _generate_rating_tables(rng):
    users = [*_EXTREME_IDS, *range(5, 49)]
    items = [*_EXTREME_IDS, *range(40, 84)]
    rating_values = [1.0, 2.0, 3.0, 4.0, 5.0] * 5 + [
        0.0,
        2.5,
        3.7,
        -2.0,
        9.0,
        None,
        nan,
        inf,
    ]
    pairs = [(user, items[0]) for user in users] + [(users[1], item) for item in items]
    for i, user in enumerate(users[:30]):
        pairs += [(user, item) for item in rng.sample(items[i % 4 * 6 :][:12], 9)]
    pairs += [(rng.choice(users), rng.choice(items)) for _ in range(120)] + [
        pairs[7]
    ] * 200
    held_out = (
        rng.sample(sorted(set(pairs)), 70)
        + [(777, items[0]), (users[0], 777), (777, 777)] * 2
    )
    item_pairs = [
        (rng.choice(items + [777]), rng.choice(items)) for _ in range(400)
    ] + [(777, 778)]
    return {
        "ratings": _number_and_shuffle(
            [(*pair, rng.choice(rating_values)) for pair in pairs], rng
        ),
        "holdout_ratings": [(*pair, rng.choice(rating_values)) for pair in held_out],
        "item_pairs": [(*pair, rng.choice([0.5, None])) for pair in item_pairs]
        + [(items[0], item, 1.0) for item in items],
    }


def _generate_rating_lines(rng):
    ids = ["5", "+6", "007", "-1", "40", "41"] * 4 + [
        "",
        " 5",
        "5.0",
        "٣",
        '"5"',
        "1" * 19,
    ]
    rating_values = ["4", "3.5", "-0", "+2.50"] * 3 + [
        "4.",
        ".5",
        "1e0",
        "NaN",
        "",
        "4\n",
    ]
    rows = []
    for file_name in ("ratings-1.csv", "holdout-1.csv", "Holdout.csv"):
        records = [
            [rng.choice(ids), rng.choice(ids), rng.choice(rating_values), "", "x"][
                : rng.choice([1, 3, 3, 4, 4, 5])
            ]
            for _ in range(60)
        ]
        rows += [
            (file_name, line)
            for line in ["user,item", *map(",".join, records), "user,item", ""]
        ]
    return _number_and_shuffle(rows + [("numbers.csv", "1,2,3,4")] * 2, rng)


def _generate_json_lines(rng, n_lines, values_by_field):
    def generate_line():
        names = rng.sample(list(values_by_field) * 2, len(values_by_field) + 1)
        fields = (
            f'"{name}": {json.dumps(rng.choice(values_by_field[name]))}'
            for name in names
        )
        return "{" + ", ".join(fields) + "}"

    return _number_and_shuffle(
        [
            (text,)
            for text in [generate_line() for _ in range(n_lines)] + _MALFORMED_JSON
        ],
        rng,
    )


def _generate_review_tables(rng):
    asins = [*_EDGE_CASE_STRING_IDS[:7], "", None, 10]
    review_fields = {
        "asin": asins,
        "overall": [1, 2.5, 4.0, 5, 1e3, "4.0", None, True],
        "reviewer": [*_EDGE_CASE_STRING_IDS[:6], "", 7],
        "unix_time": [1_700_000_000, -5, 2**63, 1.0, "1"],
        "earlier": [{"overall": 1, "asin": "z"}, ['"}'], "\\"],
    }
    product_fields = {
        "asin": asins,
        "brand": [*_EDGE_CASE_STRING_IDS[3:9], ' "q", ', "", " ", "  ", None, 3],
    }
    return {
        "review_lines": _generate_json_lines(rng, 300, review_fields),
        "product_lines": _generate_json_lines(rng, 24, product_fields),
    }


def _generate_basket_tables(rng):
    users = [*_EDGE_CASE_STRING_IDS, *"uvw"]
    items = [*_EDGE_CASE_STRING_IDS, *"ijkl"]
    pairs = [(user, item) for user in users for item in items if rng.random() < 0.8]
    itemsets = [
        rng.choices([*items, None, "", "unknown"], k=rng.randrange(6))
        for _ in range(40)
    ]
    return {
        "basket_pairs": pairs
        + pairs[:20]
        + [(None, "a"), ("a", None), ("", "a"), ("only blanks", "")],
        "candidate_sets": _number_and_shuffle(
            [(itemset,) for itemset in [*itemsets, None, items, items[::-1]]], rng
        ),
    }


def _generate_stream_tables(rng):
    def generate_timestamp():
        return (
            rng.choice([0, 600, 3600, 1_717_200_000]) * 10**6
            + rng.randrange(-150, 150) * 500_000
        )

    words = ["#a", "#a", "#A", "#a,", "#", "##", "x#y", "#c\t#d", ""]
    words += ["#😀", "😀#f", "#￮", "＃b", "ÉTÉ", "é\N{NO-BREAK SPACE}#e"]
    posts = []
    for post_id in range(90):
        received_at, delay = generate_timestamp(), rng.choice(
            [0, 0, 5 * 10**6, -(10**6), 120 * 10**6, 120 * 10**6 + 1]
        )
        text = rng.choice(
            [None, *[" ".join(rng.choices(words, k=rng.randrange(5)))] * 9]
        )
        posts.append(
            (
                post_id % 80,
                received_at,
                rng.choice([None, *[received_at - delay] * 9]),
                text,
            )
        )
    redelivered = [
        (post_id, received_at + 3 * 10**6, posted_at, text)
        for post_id, received_at, posted_at, text in posts[:9]
    ]
    lines = [
        "0",
        "-8",
        "+7",
        "007",
        "524289",
        str(2**59),
        "1" * 19,
        " 12",
        "12.0",
        "",
        "12\n",
        "x",
    ]
    return {
        "posts": posts + posts[:5] + redelivered,
        "visitor_lines": _number_and_shuffle(
            [(generate_timestamp(), rng.choice(lines)) for _ in range(150)], rng
        ),
        "track_terms": [(term,) for term in ["été", "#A", "#a", "two words", "", None]],
    }


def generate_edge_case_tables(seed=1):
    """Return the generated rows of every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        **_generate_rating_tables(rng),
        "rating_lines": _generate_rating_lines(rng),
        **_generate_review_tables(rng),
        **_generate_basket_tables(rng),
        **_generate_stream_tables(rng),
    }
