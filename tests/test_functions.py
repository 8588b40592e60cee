import json
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.support import rows
from touchline.functions import documents, endpoints
from touchline.functions.columns import exact_ratio
from touchline.functions.names import normalize_name
from touchline.functions.times import parse_iso_timestamp


def evaluate(texts, expression):
    """Evaluate ``expression`` for each text, with the raw string in ``endpoint`` and the parsed JSON in ``doc``."""
    df = SparkSession.active().createDataFrame(
        list(enumerate(texts)), "position int, endpoint string"
    )
    parsed_df = df.withColumn("doc", documents.parse_document(F.col("endpoint")))
    return [value for _, value in rows(parsed_df.select("position", expression))]


def assert_evaluates_to(cases, expression):
    assert dict(zip(cases, evaluate(cases, expression))) == cases


def test_parse_document_requires_exactly_one_complete_json_value():
    valid = [
        "{}",
        " [1, 2]\n",
        "null",
        '"text"',
        "-1.5e3",
        '{"a": 1, "a": 2}',
        '{"\\u00e9": "\\ud83d\\ude00"}',
    ]
    # Synthetic examples of malformed response bodies.
    invalid = [
        None,
        "",
        " ",
        "{",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "1, 2",
        "1],[2",
        "[1]]",
        "[1,]",
        "{'a': 1}",
        "NaN",
    ]
    invalid += ["<html></html>", '"open', '{"a": 01}', '{"a": "tab\there"}']
    assert_evaluates_to(
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
        F.col("doc").isNotNull(),
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_json_validation_matches_stdlib_decoder(rng):
    tokens = ["{", "}", "[", "]", ",", ":", '"k"', '"k":', "1", "null", " ", '"']
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(2000)]

    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    assert_evaluates_to(
        {text: is_valid_json(text) for text in texts}, F.col("doc").isNotNull()
    )


def test_json_exceeding_parser_limits_parses_to_null():
    def make_documents(depth, string_length, num_digits, key_length):
        return [
            "[" * depth + "]" * depth,
            json.dumps("x" * string_length),
            "1" * num_digits,
            json.dumps({"k" * key_length: 1}),
        ]

    at_limit = make_documents(999, 20_000_000, 1000, 50_000)
    over_limit = make_documents(1000, 20_000_001, 1001, 50_001)
    assert (
        evaluate(at_limit + over_limit, F.col("doc").isNotNull())
        == [True] * 4 + [False] * 4
    )


@pytest.mark.parametrize(
    ("data_type", "readings"),
    [
        (
            "int",
            {
                "7": 7,
                '"7"': 7,
                "7.0": 7,
                "1.5": None,
                "true": None,
                '"x"': None,
                "[1]": None,
                "3000000000": None,
            },
        ),
        (
            "int",
            {
                "1E0": 1,
                "1e2": 100,
                "-2.5e1": -25,
                "2.5e0": None,
                "1e-3": None,
                "3e9": None,
                "{}": None,
            },
        ),
        ("bigint", {"3e9": 3_000_000_000, "1e30": None, '"1d"': None}),
        ("boolean", {'"true"': None, '"false"': None, "[true]": None}),
        (
            "string",
            {
                '{"b": 1}': None,
                "[]": None,
                '"[1]"': "[1]",
                '"{}"': "{}",
                '""': "",
                "true": "true",
            },
        ),
        (
            "bigint",
            {
                "9007199254740993": 9007199254740993,
                "99999999999999999999": None,
                "null": None,
            },
        ),
        ("boolean", {"true": True, "false": False, "1": None, '"yes"': None}),
        ("string", {'" \\u00e9 "': " é ", '"0.20"': "0.20", "12": "12", "null": None}),
    ],
)
def test_fields_that_cannot_be_cast_are_null(data_type, readings):
    cases = {
        f'{{"a": {text}, "list": [{{"a": {text}}}]}}': value
        for text, value in readings.items()
    }
    assert_evaluates_to(cases, documents.get_field("doc", "a", data_type))
    assert_evaluates_to(
        cases, documents.get_element_fields("doc", "list", "a", data_type)[0]
    )
    assert_evaluates_to(
        cases,
        documents.get_typed_fields(
            documents.get_array_elements("doc", "list")[0], {"a": data_type}
        )[0],
    )


def test_get_field_matches_keys_exactly_and_uses_last_duplicate():
    cases = {'{"a": 1, "a": 2}': 2, '{"A": 1}': None, '{"\\u0061": 3}': 3, "[]": None}
    assert_evaluates_to(cases, documents.get_field("doc", "a", "int"))


def test_array_length_is_null_for_non_arrays():
    cases = {
        '{"a": []}': 0,
        '{"a": [1, {}, null]}': 3,
        '{"a": {}}': None,
        '{"a": "[]"}': None,
        "{}": None,
    }
    assert_evaluates_to(cases, documents.array_length("doc", "a"))


def test_timestamp_parsing_ignores_session_time_zone(setting):
    setting("spark.sql.session.timeZone", "America/Sao_Paulo")
    times = [
        "T17:30:00Z",
        "T18:30:00+01:00",
        "T12:00:00-0530",
        "T17:30:00",
        "T17:30",
        "T17:30Z",
        " 17:30:00.000",
    ]
    cases = {
        f"2024-08-16{time}": datetime(2024, 8, 16, 17, 30, tzinfo=UTC) for time in times
    }
    cases["20240816T173000Z"] = cases["20240816T1930+02"] = datetime(
        2024, 8, 16, 17, 30, tzinfo=UTC
    )
    cases["2024-08-16T17:30:00,5Z"] = datetime(
        2024, 8, 16, 17, 30, 0, 500_000, tzinfo=UTC
    )
    cases["2024-08-16T17Z"] = cases["2024-08-16T17"] = datetime(
        2024, 8, 16, 17, tzinfo=UTC
    )
    unparseable = [
        None,
        "",
        "to be set",
        "2024",
        "now",
        "2024-02-30T10:00:00Z",
        "2024-08-16T25:00:00Z",
    ]
    unparseable += [
        "2024-08-16",
        "20240816",
        "2024-08-16T",
        "2024-08-16T17:30:00 Europe/Paris",
    ]
    assert_evaluates_to(
        cases | dict.fromkeys(unparseable), parse_iso_timestamp(F.col("endpoint"))
    )


def test_iso_week_and_ordinal_dates_parse_to_same_timestamps_as_calendar_dates(setting):
    setting("spark.sql.session.timeZone", "America/Sao_Paulo")
    days = [
        datetime(2014, 12, 20, 17, 30, tzinfo=UTC) + timedelta(days=offset)
        for offset in range(2600)
    ]
    formats = ["%G-W%V-%uT17:30Z", "%GW%V%uT1930+02", "%Y-%jT17:30", "%Y%jT173000Z"]
    cases = {day.strftime(fmt): day for day in days for fmt in formats}
    invalid_dates = ["2024-W00-1", "2024-W53-1", "2024-W33-8", "2024-W33-0", "2024-W33"]
    invalid_dates += ["2023-366", "2024-000", "2024-367"]
    unparseable = [
        *(f"{date}T17:30Z" for date in invalid_dates),
        "2024-W33-5",
        "2024-229",
        "2024-229T25:00Z",
    ]
    assert_evaluates_to(
        cases | dict.fromkeys(unparseable), parse_iso_timestamp(F.col("endpoint"))
    )


def test_endpoint_kind_requires_exact_full_path_match():
    kind_by_path = {
        "bootstrap-static/": "bootstrap",
        "fixtures/": "fixtures",
        "element-summary/12/": "summary",
        "entry/7/": "profile",
        "entry/7/history/": "history",
        f"entry/{'9' * 18}/event/2/picks/": "picks",
    }
    near_misses = [
        "entry/7",
        "entry/07/",
        "entry/7/\n",
        "v2/entry/7/",
        "entry/7/?page=2",
        f"entry/{'9' * 19}/",
        "entry/٧/",
    ]
    assert_evaluates_to(
        kind_by_path | dict.fromkeys(near_misses, "other"), endpoints.endpoint_kind()
    )


def test_endpoint_paths_round_trip_through_id_columns(spark):
    paths_df = spark.createDataFrame(
        [("entry/123456789012345678/event/38/picks/",)], "endpoint string"
    )
    rebuilt_df = paths_df.withColumns(endpoints.PICKS.id_columns()).select(
        "manager_id", "gw", endpoints.PICKS.path()
    )
    assert rows(rebuilt_df) == [
        (123456789012345678, 38, "entry/123456789012345678/event/38/picks/")
    ]


def test_normalize_name_ignores_case_accents_unicode_form_and_whitespace():
    spellings = ["Ana Núñez", " ANA  NÚÑEZ\t", "ana nunez"]
    assert_evaluates_to(
        dict.fromkeys(spellings, "ana nunez") | {"ЙОСИП Ё": "иосип е", None: None},
        normalize_name(F.col("endpoint")),
    )


def test_exact_ratio_distinguishes_values_beyond_double_precision(spark):
    df = spark.createDataFrame(
        [(2**31 - 2, 2**31 - 1), (2**31 - 3, 2**31 - 2)], "a bigint, b bigint"
    )
    assert df.selectExpr("a / b").distinct().count() == 1
    assert df.select(exact_ratio("a", "b")).distinct().count() == 2
