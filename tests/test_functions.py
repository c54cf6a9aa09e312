import random

import pytest
from pyspark.sql import functions as F

from footfall.functions.json_objects import (
    extract_json_fields,
    get_member_types,
    detect_non_string_types,
)
from footfall.functions.markers import is_alert, is_warning
from footfall.functions.text import clean_text, repair_utf8
from footfall.functions.times import (
    MINUTE,
    parse_client_time,
    parse_tick_time,
    step,
    to_iso,
)
from footfall.schemas import Field
from footfall.session import create_local_df
from tests.support import brute_force
from tests.support.tables import collect_rows

SAMPLE_FIELDS = [Field("a", "a", None), Field("b", "b", None)]


def evaluate(spark, expression, values, data_type="string", name="value"):
    df = create_local_df(spark, [(value,) for value in values], f"{name} {data_type}")
    return [
        row["result"] for row in collect_rows(df.select(expression.alias("result")))
    ]


def make_mutated_json(count):
    """Generate fuzzed JSON strings by randomly inserting tokens and deleting characters."""
    rng = random.Random(1)
    tokens = [*'{}[]",:\\ \n', "null", "1", '"a"', '"A":', '"b":{}', "}{", ',"a":[]']
    texts = []
    for _ in range(count):
        text = rng.choice(
            ['{"a":"x","b":{"a":[1,"}"]},"A":true}', '{"b":"\\"","a":5}', "{}"]
        )
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(tokens)
                + text[position + rng.randrange(2) :]
            )
        texts.append(text)
    return texts


def test_markers_are_literal_and_case_sensitive(spark):
    messages = [
        "a[ERROR]b",
        "E",
        "[Error]",
        None,
        "a WARNNING b",
        "a WARNING b",
        "WARNNING b",
    ]
    alerts = evaluate(spark, is_alert(), messages, name="error_msg")
    warnings = evaluate(spark, is_warning(), messages, name="error_msg")
    assert alerts == [True, False, False, False, False, False, False]
    assert warnings == [False, False, False, False, True, False, False]


def test_markers_can_be_overridden(spark):
    assert evaluate(spark, is_warning(["WARNING"]), ["WARNING"], name="error_msg") == [
        True
    ]


@pytest.mark.parametrize("ignore_case", [False, True])
def test_json_extraction_matches_strict_parser(spark, ignore_case):
    texts = make_mutated_json(5000)
    actual = evaluate(
        spark, extract_json_fields(F.col("value"), SAMPLE_FIELDS, ignore_case), texts
    )
    for text, fields in zip(texts, actual):
        members = brute_force.parse_object(text)
        assert (fields is None) == (members is None), text
        if members is not None:
            expected = (members.any_case if ignore_case else members).get("a")
            assert fields["a"] == brute_force.as_text(expected), text


@pytest.mark.parametrize("ignore_case", [False, True])
def test_json_extraction_preserves_numeric_literals(spark, ignore_case):
    numbers = [
        "1709078400.123",
        "1e400",
        "12345678901234567890.12",
        "-0",
        "1.50",
        "-2E-7",
        "10",
    ]
    texts = [f'{{"a": {n} , "b": [{n}, {{"c": {n}}}, "x: {n}, \\""]}}' for n in numbers]
    malformed = [
        '{"a":1.5,"b":01.5}',
        '{"a":1.5,2.5:1}',
        '{"a":1.5,"b":1.}',
        '{"a":1.5,"b":--1.5}',
    ]
    actual = evaluate(
        spark,
        extract_json_fields(F.col("value"), SAMPLE_FIELDS, ignore_case),
        texts + malformed,
    )
    expected = [{"a": n, "b": f'[{n},{{"c":{n}}},"x: {n}, \\""]'} for n in numbers]
    assert actual == expected + [None] * len(malformed)


def test_json_type_detection_distinguishes_strings_from_other_types(spark):
    texts = ['{"a":5,"b":"5"}', '{"a":"[]","b":[]}', '{"a":1,"a":"x","b":false}']
    assert evaluate(
        spark, detect_non_string_types(F.col("value"), SAMPLE_FIELDS), texts
    ) == [
        {"a": "number", "b": None},
        {"a": None, "b": "array"},
        {"a": None, "b": "boolean"},
    ]
    duplicate_key_json = '{"\\u0061":null,"a":{"b":1},"":""}'
    [members] = evaluate(spark, get_member_types(F.col("value")), [duplicate_key_json])
    assert [tuple(member.values()) for member in members] == [
        ("a", "null"),
        ("a", "object"),
        ("", "string"),
    ]


def test_repair_utf8_replaces_each_invalid_byte_with_question_mark(spark):
    rng = random.Random(2)
    alphabet = b"a?\x80\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc2\xe0\xe2\xed\xef\xf0\xf4\xff"
    # Fuzz with bytes at the boundaries of the valid UTF-8 ranges.
    byte_strings = [
        bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(5000)
    ]
    byte_strings.append("é".encode() * 500_000 + b"\xff")
    expected = [brute_force.decode_with_replacement(data) for data in byte_strings]
    assert (
        evaluate(spark, repair_utf8(F.col("value")), byte_strings, "binary") == expected
    )


def test_clean_text_truncates_at_character_boundary_then_trims(spark):
    values = [
        "abcdef",
        "abcdé",
        "ab\N{FIRE}",
        "a\N{FIRE}b",
        "abc  d",
        " a\t ",
        "",
        None,
    ]
    expected = ["abcde", "abcd", "ab", "a\N{FIRE}", "abc", " a\t", "", None]
    assert evaluate(spark, clean_text(F.col("value"), 5), values) == expected


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    timestamps = [
        "2024-03-10 02:30:00.12",
        "2024-03-10T02:30:00.120999Z",
        "2024-03-10T08:00:00.12+05:30",
        "2024-03-09T03:00:00.12-23:30",
    ]
    canonical = evaluate(spark, to_iso(parse_client_time(F.col("value"))), timestamps)
    assert set(canonical) == {"2024-03-10T02:30:00.120Z"}


def test_pre_epoch_timestamps_round_down(spark):
    tick_time = parse_tick_time(F.col("value"))
    iso_times = F.array(to_iso(tick_time), to_iso(step(tick_time, MINUTE)))
    assert evaluate(spark, iso_times, ["1969-12-31T23:59:59.9999"]) == [
        ["1969-12-31T23:59:59.999Z", "1969-12-31T23:59:00.000Z"]
    ]
