"""Helpers for JSON string columns where `from_json` alone would lose information.

`from_json` does the parsing and decoding, but two of its behaviors are unsafe for ledger data: it
ignores trailing content after the first value, and it re-serializes values returned as strings, so
12345678901234.565 loses precision by passing through a double. `is_valid` detects the first case.
For the second, `read` quotes such values before parsing, and `members` extracts them verbatim.

Strings are never extracted from a variant, which Spark 4.1 decodes with the JVM's default charset.
"""

import re
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_mismatch"
_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "number": "-0123456789",
    "boolean": "tf",
    "null": "n",
}

_STRING_PATTERN = r'"(?:[^"\\]+|\\.)*+"'
_SCALAR_PATTERN = rf"{_STRING_PATTERN}|[\w.+-]+"
_ESCAPED_LETTER_PATTERN = r"\\u00[4-7]"
_OPEN = r'[\[{](?:[^\[\]{}"]+|' + _STRING_PATTERN
_CLOSE = r")*+[\]}]"
_SHALLOW_VALUE_PATTERN = f"(?>{_SCALAR_PATTERN}|{'|'.join([_OPEN] * 5)}{_CLOSE * 5})"

# Extract the raw values of the object or array `text`, however deeply they nest. Split after each
# bracket and comma outside strings, then track the nesting depth to find where each value ends.
_VALUES_BY_DEPTH_SQL = rf"""
transform(
    array(regexp_extract_all(text, r'\G(?:[^\[\]{{}},"]++|{_STRING_PATTERN})*+[\[\]{{}},]', 0)),
    pieces -> aggregate(
        pieces,
        struct(0 AS depth, 2 AS first, 1 AS here, array()::array<string> AS found),
        (s, piece) -> CASE
            WHEN right(piece, 1) IN ('[', '{{') THEN
                struct(s.depth + 1 AS depth, s.first AS first, s.here + 1 AS here, s.found AS found)
            WHEN s.depth > 1 THEN struct(
                s.depth - int(right(piece, 1) != ',') AS depth,
                s.first AS first, s.here + 1 AS here, s.found AS found
            )
            ELSE struct(
                1 AS depth, s.here + 1 AS first, s.here + 1 AS here,
                concat(s.found, array(regexp_extract(
                    array_join(slice(pieces, s.first, s.here - s.first + 1), ''),
                    r'(?s)\A\s*+(?:{_STRING_PATTERN}\s*+:\s*+)?+(.*\S)\s*+.\z'
                ))) AS found
            )
        END
    ).found
)[0]"""


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive expression, evaluating it once however often `func` uses it."""
    return F.transform(F.array(value), func)[0]


def is_valid(text: Column) -> Column:
    """Check whether the string is exactly one JSON value; false for null."""
    # In `[text,sentinel]`, the sentinel parses as the second element only without trailing content.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.slice(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    ).eqNullSafe(F.array(sentinel))


def json_type(value: Column) -> Column:
    """Return the type of a valid JSON value: object, array, string, number, boolean or null."""
    pairs = ",".join(
        f"{c}:{name}"
        for name, first_chars in _FIRST_CHARS_BY_TYPE.items()
        for c in first_chars
    )
    return F.try_element_at(
        F.str_to_map(F.lit(pairs)), F.regexp_extract(value, r"\S", 0)
    )


def shape(text: Column) -> Column:
    """Replace string values with "" and numbers with 0 in valid JSON, preserving keys."""
    strings_masked = F.regexp_replace(
        text, rf'({_STRING_PATTERN}\s*:)|(?=(")){_STRING_PATTERN}', "$1$2$2"
    )
    return F.regexp_replace(
        strings_masked, rf'\G((?:[^"\d-]+|{_STRING_PATTERN})*+)[\w.+-]+', r"$1\0"
    )


def quote(text: Column | str) -> Column:
    """Encode a string as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def decode_strings(values: Column) -> Column:
    """Decode the strings in an array of raw JSON values, dropping all other elements."""
    quoted = F.filter(values, lambda value: value.startswith('"'))
    return F.from_json(_build_array(quoted), "array<string>")


def parse(obj: Column, schema: StructType) -> Column:
    """Parse a valid JSON object into a struct; null if any member does not match the schema."""
    options = {
        **_STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    parsed = F.from_json(
        obj, StructType(list(schema)).add(_CORRUPT_RECORD_COLUMN, StringType()), options
    )
    return evaluate_once(
        parsed,
        lambda row: F.when(
            row[_CORRUPT_RECORD_COLUMN].isNull(), row.dropFields(_CORRUPT_RECORD_COLUMN)
        ),
    )


def read(obj: Column, schema: StructType) -> Column:
    """Parse a valid JSON object into a struct, coercing members to the types in the schema.

    A string field accepts any value verbatim. A boolean field accepts only booleans. A non-object
    value in a struct field is copied to each of that struct's fields. A non-object array element
    is treated as having no members.

    Most inputs take a fast path of two regex substitutions before parsing. Only those with an
    unexpected container or an unusually formatted key are coerced member by member.
    """
    string_fields = [
        name for name, data_type in _fields(schema) if isinstance(data_type, StringType)
    ]
    struct_fields = {
        name: data_type
        for name, data_type in _fields(schema)
        if isinstance(data_type, StructType)
    }
    preprocessed = _quote_numbers(
        _expand_scalars_to_structs(obj, struct_fields), string_fields
    )
    fast_path = F.when(
        ~_needs_full_coercion(obj, string_fields, struct_fields),
        parse(preprocessed, schema),
    )
    return F.coalesce(fast_path, F.from_json(_coerce_value(obj, schema), schema))


def members(value: Column) -> Column:
    """Return the `(name, value)` pairs of valid JSON in source order; empty for non-objects.

    Names are decoded, and values are raw JSON.
    """
    values_sql = _build_values_sql(after=rf"[{{,]\s*{_STRING_PATTERN}\s*:")
    pairs_sql = f"zip_with(json_object_keys(text), {values_sql}, (n, v) -> struct(n AS name, v AS value))"
    return _apply_array_sql(pairs_sql, value)


def to_string_map(pairs: Column) -> Column:
    """Convert `members` pairs to a map, decoding strings and keeping other values verbatim."""
    string_pairs = F.transform(
        pairs, lambda pair: pair.withField("value", _to_json_string(pair["value"]))
    )
    return F.from_json(build_object(string_pairs), "map<string,string>")


def get_member_value(pairs: Column, name: Column | str) -> Column:
    """Return the raw JSON value of the first `members` pair with the given name; null if absent."""
    return F.get(F.filter(pairs, lambda pair: pair["name"] == name), 0)["value"]


def elements(value: Column) -> Column:
    """Return the elements of a valid JSON value as raw JSON; empty for non-arrays."""
    return _apply_array_sql(_build_values_sql(after=r"[\[,]"), value)


def build_object(pairs: Column) -> Column:
    """Serialize `(name, value)` pairs as a JSON object; the inverse of `members`."""
    entries = F.transform(
        pairs, lambda pair: F.concat_ws(":", quote(pair["name"]), pair["value"])
    )
    return F.format_string("{%s}", F.array_join(entries, ","))


def _build_array(values: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(values, ","), F.lit("]"))


def _build_values_sql(after: str) -> str:
    """Build SQL to extract the values of `text`, using a much faster regex for shallow values.

    On a deeply nested value the regex returns only the opening bracket, which triggers a fallback
    to splitting the whole string by nesting depth.
    """
    fast_path_sql = rf"regexp_extract_all(text, r'\G\s*{after}\s*({_SHALLOW_VALUE_PATTERN}|[\[{{])')"
    with_fallback_sql = (
        f"if(arrays_overlap(cut, array('[', '{{')), {_VALUES_BY_DEPTH_SQL}, cut)"
    )
    return f"transform(array({fast_path_sql}), cut -> {with_fallback_sql})[0]"


def _apply_array_sql(sql: str, text: Column) -> Column:
    """Evaluate a SQL array expression over `text`, replacing a null result with an empty array."""
    lambda_expr = F.expr(f"text -> coalesce({sql}, array())")
    return F.call_function("transform", F.array(text), lambda_expr)[0]


def _to_json_string(value: Column) -> Column:
    return F.when(value.rlike('^["n]'), value).otherwise(quote(value))


def _fields(data_type: DataType) -> Iterator[tuple[str, DataType]]:
    """Recursively yield the name and type of every struct field."""
    if isinstance(data_type, ArrayType):
        yield from _fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield field.name, field.dataType
            yield from _fields(field.dataType)


def _expand_scalars_to_structs(
    obj: Column, struct_fields: Mapping[str, StructType]
) -> Column:
    """Rewrite `"struct": 7` as `"struct": {"a": 7, "b": 7}`."""
    for name, struct in struct_fields.items():
        expanded = _build_uniform_object(struct, "$1")
        obj = F.regexp_replace(
            obj, rf'"{name}":\s*({_SCALAR_PATTERN})', f'"{name}":{expanded}'
        )
    return obj


def _quote_numbers(obj: Column, string_fields: Collection[str]) -> Column:
    """Rewrite `"text": 1.50` as `"text": "1.50"`."""
    if not string_fields:
        return obj
    return F.regexp_replace(
        obj,
        f":{_build_value_lookaround(string_fields, '[-0-9]')}({_SCALAR_PATTERN})",
        ':"$1"',
    )


def _needs_full_coercion(
    obj: Column, string_fields: Collection[str], struct_fields: Collection[str]
) -> Column:
    """Check whether the fast path might miss a value. False positives only affect performance."""
    space_before_colon = r"(?<=\s:)"
    fallback_patterns = (
        _build_value_lookaround(string_fields, r"[\[{]"),
        _build_value_lookaround(struct_fields, r"\["),
        space_before_colon,
    )
    return obj.rlike(_ESCAPED_LETTER_PATTERN) | obj.rlike(
        f":(?:{'|'.join(fallback_patterns)})"
    )


def _build_value_lookaround(names: Collection[str], value_start: str) -> str:
    """Build a regex that matches after the colon between a key in `names` and `value_start`."""
    names_pattern = "|".join(map(re.escape, names))
    return rf'(?=\s*{value_start})(?<="(?:{names_pattern})":)\s*'


def _build_uniform_object(struct: StructType, value: str) -> str:
    return "{" + ",".join(f'"{name}":{value}' for name in struct.names) + "}"


def _coerce_value(value: Column, data_type: DataType) -> Column:
    """Rewrite a JSON value to match `data_type`, following the coercion rules of `read`."""
    match data_type:
        case StringType():
            return _to_json_string(value)
        case BooleanType():
            return F.when(value.isin("true", "false"), value).otherwise("null")
        case ArrayType(elementType=element_type):
            return _build_array(
                F.transform(
                    elements(value),
                    lambda element: _coerce_value(element, element_type),
                )
            )
        case StructType():
            coerce_pair = partial(_coerce_field, data_type)
            return build_object(
                F.transform(
                    members(value), lambda p: p.withField("value", coerce_pair(p))
                )
            )
    raise TypeError(f"JSON cannot be fitted to {data_type.simpleString()}")


def _coerce_field(struct: StructType, pair: Column) -> Column:
    value, cases = pair["value"], []
    for data_type in dict.fromkeys(field.dataType for field in struct):
        coerced = _coerce_value(value, data_type)
        if isinstance(data_type, StructType):
            expanded = F.format_string(
                _build_uniform_object(data_type, "%1$s"),
                _coerce_value(value, StringType()),
            )
            coerced = F.when(value.startswith("{"), coerced).otherwise(expanded)
        names = [field.name for field in struct if field.dataType == data_type]
        cases.append(F.when(pair["name"].isin(names), coerced))
    return F.coalesce(*cases, F.lit("null"))
