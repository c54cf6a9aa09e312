"""Strict parsing of strings that should contain exactly one JSON object.

Every function here returns null for anything else: truncated input, arrays, scalars, single quotes
and trailing content. Values are returned as strings: JSON strings are decoded, JSON null becomes
null, and numbers, booleans, arrays and objects become compact JSON, with the original formatting
of numbers preserved. For duplicate keys, the last value is used.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import let, quoted
from footfall.schemas import Field

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Spark keeps the entries of a parsed map in source order, including duplicate keys.
_MEMBERS_SCHEMA = "map<string, string>"
# The end of a key, followed by a value that starts with neither a quote nor the n of null.
_NON_STRING_VALUE_PATTERN = r'"\s*+:\s*+[^"n]'
# A number that Spark's parser would reformat: one with a fraction or exponent, or negative zero.
_INEXACT_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][-+]?\d++)?|-0)(?=\s*+[,\]}])"
)
_NEXT_INEXACT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{JSON_STRING_PATTERN}|(?!{_INEXACT_NUMBER_PATTERN})[-+.\deE]++)*+)({_INEXACT_NUMBER_PATTERN})'
# Such numbers are wrapped in a string with this prefix so the parser leaves them unchanged.
_NUMBER_TAG = "\ufdd0number\ufdd0"


def extract_json_fields(
    text: Column,
    fields: Sequence[Field],
    ignore_case: bool = False,
    exact_numbers: bool = True,
) -> Column:
    """Extract ``fields`` into a struct of strings, using each field's column name.

    If ``exact_numbers`` is false, fractional numbers are parsed as doubles, which is faster when
    most records contain one.
    """
    if not exact_numbers:
        return _extract_json_fields(text, fields, ignore_case)

    def strip_number_tags(parsed: Column) -> Column:
        tag_pattern = f'"{_NUMBER_TAG}([^"]*+)"|^{_NUMBER_TAG}'
        values = [
            F.regexp_replace(parsed[f.column], tag_pattern, "$1").alias(f.column)
            for f in fields
        ]
        return F.struct(*values)

    def parse_fields(has_inexact: Column) -> Column:
        tagged = F.regexp_replace(
            text, _NEXT_INEXACT_NUMBER_PATTERN, f'$1"{_NUMBER_TAG}$2"'
        )
        prepared = F.when(has_inexact, tagged).otherwise(text)
        return let(
            let(
                prepared,
                lambda json_text: _extract_json_fields(json_text, fields, ignore_case),
            ),
            lambda parsed: F.when(
                has_inexact & parsed.isNotNull(), strip_number_tags(parsed)
            ).otherwise(parsed),
        )

    return let(text.rlike(rf"[:,\[]\s*+{_INEXACT_NUMBER_PATTERN}"), parse_fields)


def _extract_json_fields(
    text: Column, fields: Sequence[Field], ignore_case: bool
) -> Column:
    if ignore_case:
        return let(
            _parse_json_object(text, _MEMBERS_SCHEMA),
            lambda members: _select_fields(
                F.map_keys(members), F.map_values(members), fields, ignore_case
            ),
        )
    json_schema = _build_string_schema([field.json_name for field in fields])
    return _parse_json_object(text, json_schema).cast(
        _build_string_schema([field.column for field in fields])
    )


def detect_non_string_types(
    text: Column, fields: Sequence[Field], ignore_case: bool = False
) -> Column:
    """Return each field's JSON type if it is 'number', 'boolean', 'object' or 'array', else null.

    This distinguishes ``5`` from ``"5"``. Most records contain only strings, and a regex pre-check
    avoids parsing those a second time.
    """

    def select_field_types(members: Column) -> Column:
        types = F.transform(
            members["type"],
            lambda json_type: F.when(~json_type.isin("string", "null"), json_type),
        )
        return _select_fields(members["name"], types, fields, ignore_case)

    return F.when(
        text.rlike(_NON_STRING_VALUE_PATTERN),
        let(get_member_types(text), select_field_types),
    )


def is_non_string_field(text: Column, field: Field) -> Column:
    """Check whether a non-null ``field`` is not a string. Optimized for mostly-string fields."""
    may_be_string = text.rlike(rf'"{re.escape(field.json_name)}"\s*+:\s*+"|\\')
    return (
        ~may_be_string
        | detect_non_string_types(text, [field])[field.column].isNotNull()
    )


def get_member_types(text: Column) -> Column:
    """Return each top-level member's ``name`` and ``type`` in source order, including duplicates.

    ``type`` is 'string', 'number', 'boolean', 'null', 'object' or 'array'.
    """

    def infer_member_type(name: Column, value: Column) -> Column:
        first_char = F.substring(value, 1, 1)
        json_type = (
            F.when(value.isNull(), "null")
            .when(value == "", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(name.alias("name"), json_type.alias("type"))

    def infer_member_types(members: Column) -> Column:
        # Once every string is replaced with "", a value's first character identifies its type. This
        # needs a second parse only for records that may contain a non-string value.
        reparsed = F.map_values(
            F.from_json(
                F.regexp_replace(text, JSON_STRING_PATTERN, '""'), _MEMBERS_SCHEMA
            )
        )
        empty_values = F.transform(
            F.map_values(members), lambda value: F.substring(value, 1, 0)
        )
        values = F.when(text.rlike(_NON_STRING_VALUE_PATTERN), reparsed).otherwise(
            empty_values
        )
        return F.zip_with(F.map_keys(members), values, infer_member_type)

    return let(_parse_json_object(text, _MEMBERS_SCHEMA), infer_member_types)


def to_json_object(fields: Sequence[Field]) -> Column:
    """Serialize the row's ``fields`` to single-line JSON using their JSON names, including nulls."""
    aliased_cols = [F.col(field.column).alias(field.json_name) for field in fields]
    return F.to_json(F.struct(*aliased_cols), {"ignoreNullFields": "false"})


def _build_string_schema(names: Sequence[str]) -> str:
    return "struct<" + ", ".join(f"{quoted(name)}: string" for name in names) + ">"


def _select_fields(
    keys: Column, values: Column, fields: Sequence[Field], ignore_case: bool
) -> Column:
    """Build a struct of ``fields``, taking each value from the last occurrence of its key."""
    if ignore_case:
        keys = F.transform(keys, lambda key: F.lower(key))

    def get_last_value(reversed_keys: Column, field: Field) -> Column:
        lookup_key = field.json_name.lower() if ignore_case else field.json_name
        index = F.size(reversed_keys) - F.array_position(
            reversed_keys, lookup_key
        ).cast("int")
        return F.get(values, index).alias(field.column)

    return let(
        F.reverse(keys),
        lambda reversed_keys: F.when(
            reversed_keys.isNotNull(),
            F.struct(*[get_last_value(reversed_keys, field) for field in fields]),
        ),
    )


def _parse_json_object(text: Column, schema: str) -> Column:
    # Wrap the input in an envelope so none of its keys can collide with the corrupt record column.
    envelope = F.concat(F.lit('{"body":'), text, F.lit("}"))
    parsed = F.from_json(
        envelope, f"body {schema}, corrupt string", _STRICT_JSON_OPTIONS
    )
    body = let(
        parsed, lambda result: F.when(result["corrupt"].isNull(), result["body"])
    )
    return F.when(_has_no_trailing_content(text), body)


def _has_no_trailing_content(text: Column) -> Column:
    """Check that nothing follows the first object, since Spark's parser ignores trailing content.

    Usually the first closing brace is the last character. Otherwise, insert a dummy member before
    the last brace: the first object gains a key only if that brace closes it.
    """
    before_first_brace = F.substring_index(text, "}", 1)
    with_dummy_member = F.regexp_replace(text, r"\}[ \t\r\n]*+\z", ',"":0}')
    return (
        (
            text.startswith("{")
            & (F.octet_length(before_first_brace) == F.octet_length(text) - 1)
        )
        | text.rlike(r"\A[ \t\r\n]*+\{[^}]*+\}[ \t\r\n]*+\z")
        | (
            F.array_size(F.json_object_keys(with_dummy_member))
            > F.array_size(F.json_object_keys(text))
        )
    )
