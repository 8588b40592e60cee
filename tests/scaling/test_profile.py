"""Scaling tests for JSON profiling. All documents are synthetic."""

from tests.support import payloads, recorded_plans, make_response, rows
from touchline.jobs.nested import load_nested_tables
from touchline.operators import shapes


def test_profiles_documents_without_caching_or_exploding_values(spark, output):
    payloads_df = payloads(
        make_response("entry/1/", "[]"),
        *(make_response("entry/1/", {"a": [n]}, n) for n in (3, 2, 2))
    )
    with recorded_plans(spark) as plans:
        profile = load_nested_tables(payloads_df, output)
    assert rows(profile, "path value_count mean_value") == [
        ("", 1, None),
        ("/a", 1, 1),
        ("/a/~*", 1, 2),
    ]
    assert not [
        plan
        for plan in plans[None]
        if "posexplode" in plan or "InMemoryTableScan" in plan
    ]


def test_json_text_profile_matches_variant_profile(spark):
    texts = [
        '{"a": 1e999, "b": "Infinity", "~/": [[], [null, true]], "m": {"x": 1}, "k": "first", "k": 2.0}',
        '{"c": 12345678901234567.5, "d": 9223372036854775808, "e": 2e0, "m": 1, "": "\\ud83d\\ude00é"}',
        '{"\\ud800": "\\ud800", "f": -9223372036854775808, "g": 1' + "0" * 400 + "}",
        "null",
    ]
    json_df = spark.createDataFrame(
        [("k", text) for text in texts], "kind string, text string"
    )
    expected = shapes.profile(json_df.selectExpr("kind", "parse_json(text) AS value"))
    assert rows(shapes.profile_json_text(json_df)) == rows(expected)
