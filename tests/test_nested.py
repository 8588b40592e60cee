"""Tests for tables whose nested schema is inferred from the data. All API responses are synthetic."""

import json
from collections import defaultdict
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import SparkSession

from tests.support import payloads, make_response, rows
from touchline.functions.documents import get_extra_field
from touchline.jobs.loads import load_lists
from touchline.jobs.nested import load_nested_tables
from touchline.operators import shapes
from touchline.sinks.table import Table

TYPE_NAMES = {
    dict: "struct",
    list: "array",
    bool: "boolean",
    str: "string",
    int: "number",
    float: "number",
}


def values(documents_by_kind):
    """Build a DataFrame of ``kind`` and variant ``value`` columns from lists of documents keyed by kind."""
    json_rows = [
        (kind, json.dumps(document))
        for kind, documents in documents_by_kind.items()
        for document in documents
    ]
    json_df = SparkSession.active().createDataFrame(
        json_rows, "kind string, text string"
    )
    return json_df.selectExpr("kind", "parse_json(text) AS value")


def reference_profile(path_values, path=""):
    non_null = [value for value in path_values if value is not None]
    type_names = {TYPE_NAMES[type(value)] for value in non_null}
    data_type = "mixed" if len(type_names) > 1 else min(type_names, default="null")
    if data_type == "number":
        data_type = (
            "bigint"
            if all(value % 1 == 0 and -(2**63) <= value < 2**63 for value in non_null)
            else "double"
        )
    has_mean = data_type not in ("null", "mixed", "struct")
    mean = (
        fmean(
            len(value) if isinstance(value, str | list) else value for value in non_null
        )
        if has_mean
        else None
    )
    yield path, data_type, len(non_null), mean
    children = defaultdict(list)
    for value in non_null if data_type == "struct" else ():
        for key, item in value.items():
            children[key.replace("~", "~0").replace("/", "~1")].append(item)
    if data_type == "array" and any(non_null):
        children["~*"] = [item for value in non_null for item in value]
    for segment, items in children.items():
        yield from reference_profile(items, f"{path}/{segment}")


def random_document(rng, path, depth=0):
    """Generate a random JSON document in which each path usually has the same type across documents."""
    type_index = (Random(path) if rng.random() < 0.99 else rng).randrange(
        4 if depth > 7 else 0, 8 if depth else 4
    )
    if rng.random() < 0.1:
        return None
    if type_index < 2:
        keys = rng.sample(["a", "A", "", "~*", "x/y", "é.`"], rng.randrange(4))
        return {key: random_document(rng, f"{path}/{key}", depth + 1) for key in keys}
    if type_index < 4:
        return [
            random_document(rng, f"{path}[]", depth + 1)
            for _ in range(rng.randrange(3))
        ]
    return rng.choice(
        [
            [True, False],
            ["", "7", "😀é"],
            [-3, 2.0, 1e18, 2**63 - 1],
            [1, 0.5, 2**63, 1e30],
        ][type_index - 4]
    )


def test_profile_matches_reference_implementation_on_random_documents():
    rng = Random(5)
    documents_by_kind = {
        kind: [random_document(rng, kind) for _ in range(25)] for kind in "abcdefghijkl"
    }
    expected = sorted(
        (kind, *row)
        for kind, documents in documents_by_kind.items()
        for row in reference_profile(documents)
    )
    assert {row[2] for row in expected} == {
        "null",
        "mixed",
        "struct",
        "array",
        "boolean",
        "string",
        "bigint",
        "double",
    }
    assert max(path.count("/") for _, path, *_ in expected) > 5
    assert rows(shapes.profile(values(documents_by_kind))) == [
        pytest.approx(row) for row in expected
    ]


def test_nested_load_infers_types_and_is_idempotent(spark, output):
    profile = {"leagues": [{"id": 2.0, "ID": "x"}, {"id": 1}], "kit": {}, "note": None}
    profile |= {"either": {"a": 1}, "batch": True}
    payloads_df = payloads(
        make_response("entry/5/", [1]),
        *[make_response("entry/5/", profile, attempt=2)] * 2,
        make_response("entry/5/", {"late": 1}, attempt=3),
        make_response("entry/6/", '{"manager_id": "7", "either": 0, "either": 3}'),
        make_response("fixtures/", {"detail": "updating"}),
        make_response("fixtures/", [{"odds": [[1, 2.5], []]}, None], attempt=2),
        make_response("element-summary/1/", {"history": None}),
        make_response("entry/05/", {"unknown": 1}),
    )
    first_run_rows = rows(load_nested_tables(payloads_df, output))
    assert rows(load_nested_tables(payloads_df, output)) == first_run_rows

    def read_table(name):
        return Table(spark, f"{output}/{name}").read()

    assert read_table("profile").dtypes[2:] == [
        ("batch_2", "boolean"),
        ("either", "variant"),
        ("kit", "struct<_empty:string>"),
        ("leagues", "array<struct<ID_2:string,id:bigint>>"),
        ("manager_id_2", "string"),
        ("note", "string"),
    ]
    assert rows(
        read_table("profile").selectExpr(
            "manager_id", "to_json(either)", "kit", "leagues.id", "manager_id_2"
        )
    ) == [
        (5, '{"a":1}', {"_empty": None}, [2, 1], None),
        (6, "3", None, None, "7"),
    ]
    assert rows(read_table("fixtures")) == [(1, [{"odds": [[1.0, 2.5], []]}, None])]
    assert (read_table("picks").columns, read_table("picks").count()) == (
        ["snapshot_id", "manager_id", "gw"],
        0,
    )
    assert rows(read_table("quarantine"), "endpoint reason recovered") == [
        ("element-summary/1/", "missing_key", False),
        ("entry/5/", "wrong_type", True),
        ("fixtures/", "wrong_type", True),
    ]


def test_objects_over_field_or_depth_limit_are_fully_profiled_and_stored_as_variant(
    monkeypatch,
):
    monkeypatch.setattr(shapes, "MOST_FIELDS", 2)
    monkeypatch.setattr(shapes, "MOST_DEPTH", 2)
    document = {
        "by_id": {"1": [1], "2": [2], "3": [3]},
        "deep": {"down": {"under": 1}, "level": 2},
        "flat": 3,
    }
    variant_df = values({"only": [document]})
    profile_df = shapes.profile(variant_df)
    assert rows(profile_df) == sorted(
        ("only", *row) for row in reference_profile([document])
    )
    typed_df = shapes.expand_variant(
        variant_df, [], shapes.infer_merged_types(profile_df)["only"]
    )
    assert typed_df.dtypes == [
        ("by_id", "variant"),
        ("deep", "struct<down:variant,level:bigint>"),
        ("flat", "bigint"),
    ]
    assert json.loads(typed_df.selectExpr("to_json(struct(*))").first()[0]) == document


def test_undeclared_fields_expand_to_typed_columns(output):
    def load_teams(snapshot_id, *teams):
        payloads_df = payloads(
            make_response(
                "bootstrap-static/", {"teams": teams}, snapshot_id=snapshot_id
            )
        )
        return load_lists(payloads_df, output, "teams")["teams"]

    base_df = load_teams(1, {"id": 1})
    assert shapes.with_extra_columns(base_df).columns == base_df.drop("extra").columns

    load_teams(
        2,
        {
            "id": 2,
            "code": "7",
            "rank": 7,
            "fit": "true",
            "kit": {"sizes": [1, 2.5]},
            "Name": "x",
            "extra": 1,
        },
    )
    teams_df = load_teams(3, {"id": 3, "fit": True, "kit": {"away": False}})
    assert rows(teams_df.select("id", get_extra_field("fit", "boolean"))) == [
        (1, None),
        (2, None),
        (3, True),
    ]
    assert len(teams_df.toArrow()) == 3
    expanded_df = shapes.with_extra_columns(teams_df)
    assert expanded_df.dtypes[len(base_df.columns) - 1 :] == [
        ("Name_2", "string"),
        ("code", "string"),
        ("extra", "bigint"),
        ("fit", "variant"),
        ("kit", "struct<away:boolean,sizes:array<double>>"),
        ("rank", "bigint"),
    ]
    assert rows(
        expanded_df.selectExpr("id", "code", "rank", "to_json(fit)", "kit")
    ) == [
        (1, None, None, None, None),
        (2, "7", 7, '"true"', {"away": None, "sizes": [1.0, 2.5]}),
        (3, None, None, "true", {"away": False, "sizes": None}),
    ]
