"""Tests for strict JSON parsing and the rating reports. Input lines are synthetic, some deliberately malformed."""

import csv
import json

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from cotaste.jobs import reviews as jobs
from cotaste.operators import reviews
from cotaste.sources.readers import read_json_table
from cotaste.sources.writers import write_table
from tests.support import (
    assert_rows_equal,
    list_part_files,
    write_lines,
    read_output_text,
)

INVALID_JSON_OBJECTS = [
    "",
    "null",
    '[{"asin": "a"}]',
    '{"asin": "a"',
    '{"asin": "a',
    '{"asin": "a"} trailing',
    '{"asin": "a"}{"asin": "b"}',
    '{"asin": "a"},{"asin": "b"}',
    '{"asin": "a"}]',
    '{"asin": "a"},{"_end": 1}]',
    "{'asin': 'a'}",
    '{"asin": "a",}',
    '{"asin": "a", "overall": NaN}',
    '{"asin": "a", "overall": 01}',
    '{"asin": "raw\ttab", "overall": 1}',
    '{"asin": "a", "body": "raw\ttab"}',
    '{"asin": "a", "overall": 4, "reviewer": "\\ub"}',
    '{"asin": "a", "overall": 4, "unix_time": [+1]}',
    '{"asin": "a"}], "trio": [{}, {"asin": "b"}',
    '{"asin": "bad \\q escape", "overall": 1}',
]


def write_json_lines(path, field_names, rows):
    return write_lines(
        path,
        [json.dumps(dict(zip(field_names, row, strict=True))) for row in rows]
        + ["{broken"],
    )


def test_invalid_json_objects_are_marked_malformed(frame):
    lines_df = frame("line string", [(line,) for line in INVALID_JSON_OBJECTS])
    assert_rows_equal(
        reviews.parse_reviews(lines_df),
        [(line, *[None] * 4, "malformed") for line in INVALID_JSON_OBJECTS],
    )
    assert_rows_equal(reviews.profile_fields(lines_df), [])


def test_parse_reviews_enforces_json_types_and_keeps_last_duplicate_key(frame):
    expected = {
        ' {"\\u0061sin": "\\u00e9", "overall": 4, "unix_time": -7} ': (
            "é",
            None,
            4.0,
            -7,
            "ok",
        ),
        '{"asin": 12, "overall": 1e1, "unix_time": 1.0}': (
            None,
            None,
            10.0,
            None,
            "no_asin",
        ),
        '{"asin": "", "overall": "4.0", "unix_time": 9223372036854775808}': (
            "",
            *[None] * 3,
            "no_rating",
        ),
        '{"asin": "a", "asin": "b", "overall": 1, "overall": null}': (
            "b",
            None,
            None,
            None,
            "no_rating",
        ),
        '{"ASIN": "a", "x": {"asin": "b", "asin": "c"}, "reviewer": "r"}': (
            None,
            "r",
            None,
            None,
            "no_asin",
        ),
        '{"asin": {"x": 1, "x": 2}, "overall": 2.5}': (
            None,
            None,
            2.5,
            None,
            "no_asin",
        ),
        '{"asin":"a","overall":4,"overall":{"x":1,"x":2}}': (
            "a",
            None,
            None,
            None,
            "no_rating",
        ),
        '{"reviewer":{"z":{"k":1,"k":2}},"asin":"d","overall":3}': (
            "d",
            None,
            3.0,
            None,
            "ok",
        ),
    }
    parsed_df = reviews.parse_reviews(
        frame("line string", [(line,) for line in expected])
    )
    assert_rows_equal(parsed_df, [(line, *fields) for line, fields in expected.items()])


def test_brand_is_null_when_last_duplicate_key_is_an_object(frame):
    line = '{"asin":"e","brand":"Old","brand":{"x":1,"x":2}}'
    lines_df = frame(
        "line string", [(line,), (line.replace('"', "'").replace("'e'", """'"e'"""),)]
    )
    assert_rows_equal(reviews.parse_products(lines_df), [("e", None), (None, None)])
    assert_rows_equal(
        reviews.parse_products(lines_df, single_quotes=True),
        [("e", None), ('"e', None)],
    )


def json_objects(values):
    """Return a strategy for serialized JSON objects, using a small key set so duplicate keys are common."""
    members = st.tuples(st.sampled_from([*reviews.REVIEW_SCHEMA, "x"]), values).map(
        '"%s": %s'.__mod__
    )
    return st.lists(members, max_size=6).map(
        lambda entries: "{" + ", ".join(entries) + "}"
    )


JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.text('s"{[\\é1', max_size=4)
    | st.floats(-1e9, 1e9)
)
JSON_VALUES = st.recursive(
    JSON_SCALARS.map(json.dumps)
    | st.sampled_from(["1e999", "1E2", '{"x": 1, "x": 2}']),
    lambda children: json_objects(children) | children.map("[{}]".format),
    max_leaves=5,
)


@given(st.lists(json_objects(JSON_VALUES), min_size=40, max_size=60))
@settings(
    max_examples=8,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
def test_parse_reviews_matches_stdlib_json_with_duplicate_keys_at_any_depth(
    frame, lines
):
    def cast_or_none(value, data_type):
        if data_type == "double":
            return float(value) if type(value) in (int, float) else None
        if data_type == "bigint":
            return value if type(value) is int and -(2**63) <= value < 2**63 else None
        return value if type(value) is str else None

    parsed_df = reviews.parse_reviews(frame("line string", [(line,) for line in lines]))
    for row in parsed_df.toArrow().to_pylist():
        fields = json.loads(row.pop("line"))
        expected = {
            name: cast_or_none(fields.get(name), data_type)
            for name, data_type in reviews.REVIEW_SCHEMA.items()
        }
        assert row.pop("status") != "malformed" and row == expected


def test_profile_fields_counts_top_level_json_types(frame):
    lines = [
        '{"a": "1", "a": 1, "b": {"c": 1, "c": 2}, "": null}',
        json.dumps(
            {"a": '{"quoted": "json"}\\' * 5000, "b": [], "A": False, "big": -1e300}
        ),
        '{"a": "true", "b": "[", "big": 1e999}',
    ]
    assert_rows_equal(
        reviews.profile_fields(frame("line string", [(line,) for line in lines])),
        [
            ("a", "number", 1),
            ("a", "string", 2),
            ("A", "boolean", 1),
            ("", "null", 1),
            ("big", "number", 2),
        ]
        + [("b", json_type, 1) for json_type in ("object", "array", "string")],
    )


def test_product_report_writes_single_sorted_file_and_refuses_overwrite(
    spark, tmp_path
):
    ratings = [("b", 1), ("a", 5), ("a", 3), ("c", None)]
    path = write_json_lines(tmp_path / "reviews.json", ("asin", "overall"), ratings)
    jobs.product_rating_report(spark, path, str(tmp_path / "out"))
    with pytest.raises(FileExistsError):
        jobs.product_rating_report(spark, path, str(tmp_path / "out"))
    assert len(list_part_files(tmp_path / "out")) == 1
    assert read_output_text(tmp_path / "out") == "asin,rating_avg\na,4.0\nb,1.0\nc,\n"


def test_brand_report_averages_reviews_and_preserves_special_characters(
    spark, tmp_path, as_if_large
):
    ratings = zip("aabcdefgh", [5, 3, 1, 2, 4, 3, 5, 2, 1], strict=True)
    brands = zip(
        "abcdefg", ["X", "X", None, "", " ", "  ", ' Big, "Co" \\'], strict=True
    )
    reviews_path = write_json_lines(
        tmp_path / "reviews.json", ("asin", "overall"), ratings
    )
    products_path = write_json_lines(
        tmp_path / "products.json", ("asin", "brand"), brands
    )
    for _ in range(2):
        jobs.brand_rating_report(
            spark, reviews_path, products_path, str(tmp_path / "out")
        )
    (report_file,) = list_part_files(tmp_path / "out")
    assert list(csv.reader(report_file.read_text().splitlines())) == [
        ["brand", "rating_avg"],
        ["  ", "5.0"],
        [' Big, "Co" \\', "2.0"],
        ["X", "3.0"],
    ]


def test_single_quotes_are_accepted_only_when_enabled(spark, tmp_path):
    path = write_lines(
        tmp_path / "dump.txt", [{"asin": "a", "overall": 2, "brand": "O'Hara"}]
    )
    for single_quotes, expected in ((False, []), (True, [("O'Hara", 2.0)])):
        result = jobs.brand_rating_report(
            spark, path, path, str(tmp_path / "out"), single_quotes
        )
        assert_rows_equal(result.rows, expected)


def test_load_jobs_are_idempotent(spark, tmp_path):
    rows = [("a", 4, "X"), ("b", None, " ")]
    path = write_json_lines(tmp_path / "lines.json", ("asin", "overall", "brand"), rows)
    for _ in range(2):
        jobs.load_reviews(spark, path, str(tmp_path / "out"))
        jobs.load_branded_products(spark, path, str(tmp_path / "products"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/reviews")), [(1, "a", None, 4.0, None)]
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert_rows_equal(
        quarantine_df.selectExpr("line_id", "left(line, 7)", "status"),
        [(2, '{"asin"', "no_rating"), (3, "{broken", "malformed")],
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "products")), [(1, "a", "X")])


def test_load_does_not_overwrite_unrelated_data(spark, tmp_path):
    path = write_json_lines(tmp_path / "products.json", ("asin", "brand"), [("a", "X")])
    for output_path in (str(tmp_path), path):
        with pytest.raises(FileExistsError):
            jobs.load_branded_products(spark, path, output_path)
    assert (tmp_path / "products.json").is_file()


@pytest.mark.parametrize(
    "name", ["part-00000.parquet", "_temporary/0/part-00000.parquet"]
)
def test_write_table_does_not_overwrite_output_of_another_spark_job(
    spark, tmp_path, name
):
    write_lines(tmp_path / "out" / name, ["keep me"])
    (tmp_path / "out/_temporary").mkdir(exist_ok=True)
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / "out"))
    assert (tmp_path / "out" / name).is_file()


def test_interrupted_write_can_be_retried(spark, tmp_path):
    output_path = tmp_path / "our table"
    with pytest.raises(PySparkException, match="stopped by the test"):
        write_table(
            spark.range(1).selectExpr("int(raise_error('stopped by the test')) AS id"),
            str(output_path),
        )
    write_lines(
        output_path / "part-00000.parquet", ["left over from a half-finished commit"]
    )
    assert_rows_equal(write_table(spark.range(1), str(output_path)), [(0,)])
    assert list(tmp_path.iterdir()) == [output_path]


def test_read_json_table_infers_schema(spark, tmp_path):
    path = write_json_lines(tmp_path / "lines.json", ("asin", "price"), [("a", 1.5)])
    assert_rows_equal(read_json_table(spark, path), [("a", 1.5)])
