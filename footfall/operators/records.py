"""Split raw files into JSON records, which senders concatenate without a delimiter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import let, evaluate_once
from footfall.functions.json_objects import JSON_STRING_PATTERN, extract_json_fields
from footfall.functions.text import bytes_as_chars, chars_as_bytes, repair_utf8
from footfall.schemas import EVENT_FIELDS, Field

# Inside JSON a closing brace is never followed by an opening one. So an outer object, at any
# nesting depth, ends at the first brace outside a string that is followed by '{' or end of input.
_RECORD_BOUNDARY = r"[ \t\r]*+(?:\{|\z)"
_OUTER_OBJECT = rf'\{{(?:[^"}}]++|{JSON_STRING_PATTERN}|\}}(?!{_RECORD_BOUNDARY}))*+\}}'
# Any unmatched remainder of a line becomes a final fragment, which then fails to parse.
_RECORD_OR_REMAINDER = rf"(?s)(?![ \t\r])(?:{_OUTER_OBJECT}|.++)"

# Fast path: most records are short, flat, strict JSON objects that a regex alone can validate.
_WHITESPACE = r"[ \t\r]*+"
_STRICT_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_MEMBER = rf"{_WHITESPACE}{_STRICT_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{_STRICT_STRING}|null){_WHITESPACE}"
_FLAT_OBJECT = rf"\A\{{{_MEMBER}(?:,{_MEMBER})*+\}}\z"
_LONGEST_FLAT_OBJECT = 10_000


def split_records(
    files: DataFrame,
    fields: Sequence[Field] = EVENT_FIELDS,
    ignore_case: bool = False,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode each row's ``content`` into one row per record and one per malformed line.

    A valid line holds concatenated JSON objects, with optional whitespace. Any other non-blank
    line is malformed as a whole. ``content`` may be a whole file or any chunk of complete lines.
    The new columns are:

    - ``record_no``: the record's 1-based position among the records of its ``content``;
    - ``bad_line``: true for a malformed line, whose ``record_no`` and fields are null;
    - ``raw``: the bytes of the record or line, unchanged;
    - the untruncated text of each of ``fields``, with '?' for each invalid UTF-8 byte.

    With ``keep_empty``, blank content yields one row whose ``raw`` is null. No shuffle is needed.
    Lines are validated first, and fields are extracted only after the explode, so a task holds
    little more than the bytes of one ``content`` in memory.
    """

    def parse_fields(
        raw: Column, selected_fields: Sequence[Field], **options: bool
    ) -> Column:
        return let(
            repair_utf8(raw),
            lambda text: extract_json_fields(text, selected_fields, **options),
        )

    def is_json_object(fragment: Column) -> Column:
        is_flat = (F.octet_length(fragment) <= _LONGEST_FLAT_OBJECT) & fragment.rlike(
            _FLAT_OBJECT
        )
        members = parse_fields(
            chars_as_bytes(fragment), fields[:1], ignore_case=True, exact_numbers=False
        )
        return is_flat | members.isNotNull()

    def make_item(chars: Column, is_valid: bool) -> Column:
        return F.struct(chars.alias("chars"), F.lit(is_valid).alias("good"))

    def split_line(line: Column) -> Column:
        return let(
            F.regexp_extract_all(line, F.lit(_RECORD_OR_REMAINDER), 0),
            lambda fragments: F.when(
                F.forall(fragments, is_json_object),
                F.transform(fragments, lambda fragment: make_item(fragment, True)),
            ).otherwise(F.array(make_item(line, False))),
        )

    def order_valid_first(items: Column) -> Column:
        return F.concat(
            F.filter(items, lambda i: i["good"]), F.filter(items, lambda i: ~i["good"])
        )

    lines = F.split(bytes_as_chars(F.col("content")), "\n")
    items = let(F.flatten(F.transform(lines, split_line)), order_valid_first)
    passthrough_columns = [name for name in files.columns if name != "content"]
    is_valid = F.col("_item.good")
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = files.select(
        *passthrough_columns, explode(items).alias("_place", "_item")
    ).select(
        *passthrough_columns,
        F.when(is_valid, F.col("_place").cast("bigint") + 1).alias("record_no"),
        is_valid.eqNullSafe(False).alias("bad_line"),
        chars_as_bytes(F.col("_item.chars")).alias("raw"),
    )
    values = parse_fields(F.col("raw"), fields, ignore_case=ignore_case)
    parsed = exploded.select(
        "*",
        evaluate_once(F.when(F.col("record_no").isNotNull(), values)).alias("_values"),
    )
    return parsed.select(*exploded.columns, "_values.*")
