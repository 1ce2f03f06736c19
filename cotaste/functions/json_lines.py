"""Strict JSON Lines parsing.

Spark's JSON parser is lenient in three ways that would let malformed records through:

- It coerces types. Fields are therefore first read as variants, which preserve their JSON type.
- It ignores content after the first value. Each line is therefore parsed as ``[sentinel, line, sentinel]``,
  which must yield exactly those three elements. The sentinel is the line's own hash, which the line
  itself will not contain.
- It recovers from errors inside a field. The corrupt record column is therefore checked as well.

Variant parsing also fails on duplicate keys, which are valid JSON. Partial results of a failed parse
are discarded: the line is reparsed as a map of strings, which is slower but accepts any valid object.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

_LINE_HASH_SQL = "string(xxhash64(line))"

# Maps each declared column type to the predicate that a variant's type must satisfy.
_TYPE_PREDICATES = {
    "string": "= 'STRING'",
    "bigint": "= 'BIGINT'",
    "double": "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
    "boolean": "= 'BOOLEAN'",
}


def _parse(text: str, object_type: str, single_quotes: bool) -> str:
    wrapped_json = f"""concat('{{"trio":[{{"_mark":', {_LINE_HASH_SQL}, '}},', {text}, ',{{"_mark":', {_LINE_HASH_SQL}, '}}]}}')"""
    options = f"""map('allowSingleQuotes', '{single_quotes}', 'allowNonNumericNumbers', 'false',
                      'columnNameOfCorruptRecord', 'error')"""
    return f"from_json({wrapped_json}, 'trio array<{object_type}>, error string', {options})"


def _parse_as_map(single_quotes: bool) -> str:
    """Parse a line as a map, prefixing all strings and keys with "s" so the first character identifies the type."""
    quote_chars = "\\x22\\x27" if single_quotes else "\\x22"
    string_pattern = (
        rf"([{quote_chars}])((?:[^{quote_chars}\\]++|\\.|(?!\1)[{quote_chars}])*+\1?)"
    )
    return _parse(
        f"regexp_replace(line, r'{string_pattern}', '$1s$2')",
        "map<string, string>",
        single_quotes,
    )


def _extract_single_object(parsed: str) -> str:
    """Return the parsed object, or null unless the line is exactly one object and parsed without error."""
    sentinels_match = " AND ".join(
        f"get({parsed}.trio, {i})['_mark'] = {_LINE_HASH_SQL}" for i in (0, 2)
    )
    return f"if({parsed}.error IS NULL AND size({parsed}.trio) = 3 AND {sentinels_match}, get({parsed}.trio, 1), NULL)"


def _with_columns_evaluated_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns via generator expressions so they are not re-evaluated for every filter on a field."""
    for name, expression in expressions.items():
        df = df.selectExpr("*", f"explode(array({expression})) AS {name}")
    return df


def _bind_variables(body: str, **bindings: str) -> str:
    """Bind variables for use in later bindings and ``body``; unlike columns, they are evaluated on demand."""
    for name, expression in reversed(bindings.items()):
        body = f"transform(array({expression}), {name} -> {body})[0]"
    return body


def _last_field_value(name: str) -> str:
    matching_entries = (
        f"filter(map_entries(_texts), entry -> entry.key = {'s' + name!r})"
    )
    return f"try_element_at({matching_entries}, -1).value"


def _to_scalar_variant(text: str) -> str:
    """Convert a type-tagged string to a variant, or null for objects and arrays. Infinite numbers are quoted."""
    return f"""CASE WHEN startswith({text}, 's') THEN substring({text}, 2)::variant
                    WHEN startswith({text}, '"') THEN double(trim('"' FROM {text}))::variant
                    WHEN left({text}, 1) NOT IN ('{{', '[') THEN try_parse_json({text}) END"""


def parse_fields(
    lines_df: DataFrame, schema: Mapping[str, str], single_quotes: bool = False
) -> DataFrame:
    """Parse the ``line`` column, adding ``is_object`` and the top-level fields declared in ``schema``.

    Missing fields and fields with a mismatched JSON type are null. Duplicate keys take the last value.
    With ``single_quotes``, single-quoted strings are also accepted, as in dumps of Python dictionaries.
    """
    variant_fields = ", ".join(f"`{name}`: variant" for name in schema)
    fallback_fields = ", ".join(
        f"{_to_scalar_variant(f'_lasts[{i}]')} AS `{name}`"
        for i, name in enumerate(schema)
    )
    fallback_expr = _bind_variables(
        f"if(_texts IS NULL, NULL, struct({fallback_fields}, '' AS _mark))",
        _reparsed=_parse_as_map(single_quotes),
        _texts=_extract_single_object("_reparsed"),
        _lasts=f"array({', '.join(map(_last_field_value, schema))})",
    )
    temp_columns = {
        "_parsed": _parse(
            "line", f"struct<{variant_fields}, _mark: string>", single_quotes
        ),
        "_object": f"if(_parsed.error IS NULL, {_extract_single_object('_parsed')}, {fallback_expr})",
    }
    field_exprs = [
        f"if(schema_of_variant(_object.`{name}`) {_TYPE_PREDICATES[data_type]},"
        f" try_variant_get(_object.`{name}`, '$', '{data_type}'), NULL) AS `{name}`"
        for name, data_type in schema.items()
    ]
    return _with_columns_evaluated_once(lines_df, **temp_columns).selectExpr(
        f"* EXCEPT ({', '.join(temp_columns)})",
        "_object IS NOT NULL AS is_object",
        *field_exprs,
    )


def infer_field_types(lines_df: DataFrame) -> DataFrame:
    """Return ``field_name, kind`` for each top-level field of each line that is a single JSON object."""
    return (
        _with_columns_evaluated_once(
            lines_df,
            _parsed=_parse_as_map(single_quotes=False),
            _object=_extract_single_object("_parsed"),
        )
        .selectExpr(
            "reverse(map_keys(_object)) AS names",
            "reverse(map_values(_object)) AS texts",
        )
        .selectExpr("names", "posexplode(texts) AS (place, text)")
        .filter("array_position(names, names[place]) = place + 1")
        .selectExpr(
            "substring(names[place], 2) AS field_name",
            """CASE WHEN text IS NULL THEN 'null'
                    WHEN startswith(text, 's') THEN 'string'
                    WHEN startswith(text, '{') THEN 'object'
                    WHEN startswith(text, '[') THEN 'array'
                    WHEN text IN ('true', 'false') THEN 'boolean'
                    ELSE 'number' END AS kind""",
        )
    )
