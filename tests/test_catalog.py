"""Tests for the document catalog and its lookups. All responses are synthetic."""

import re

import pytest

from tests.support import Stopped, payloads, make_response, rows, fail_before_upsert
from touchline.cli import main
from touchline.jobs.catalog import find_documents, update_catalog


def test_values_outside_arrays_are_indexed_by_json_pointer(output):
    body = '{"a/b": {"~": {"": 1e2}}, "n": 1, "\\u006e": "7", "N": null, "list": [{"x": 1}, 2], "yes": true, "o": {}}'
    fields_df = update_catalog(
        payloads(
            make_response("entry/5/event/2/picks/", body),
            make_response("entry/05/", '" é"'),
        ),
        output,
    )
    assert rows(
        fields_df.filter("gw = 2 AND manager_id = 5"),
        "path json_type text_value number_value entries",
    ) == [
        ("", "object", None, None, 6),
        ("/N", "null", None, None, None),
        ("/a~1b", "object", None, None, 1),
        ("/a~1b/~0", "object", None, None, 1),
        ("/a~1b/~0/", "number", None, 100.0, None),
        ("/list", "array", None, None, 2),
        ("/n", "string", "7", None, None),
        ("/o", "object", None, None, 0),
        ("/yes", "boolean", "true", None, None),
    ]
    assert rows(fields_df.filter("manager_id IS NULL"), "endpoint path text_value") == [
        ("entry/05/", "", " é")
    ]


def test_reruns_are_idempotent_and_lower_attempt_replaces_document(output):
    responses = [
        make_response("entry/5/", {"old": 1}, attempt=3),
        make_response("fixtures/", []),
    ]
    with fail_before_upsert("documents"), pytest.raises(Stopped):
        update_catalog(payloads(*responses), output)
    assert update_catalog(payloads(*responses), output).count() == 3
    updated_df = update_catalog(
        payloads(*responses, make_response("entry/5/", {"new": 1}, attempt=2)), output
    )
    assert rows(updated_df, "endpoint path") == [
        ("entry/5/", ""),
        ("entry/5/", "/new"),
        ("fixtures/", ""),
    ]


def test_lookup_returns_full_documents_and_pushes_down_filters(spark, output, capsys):
    paths = [
        "element-summary/5/",
        "entry/5/",
        "entry/5/event/1/picks/",
        "entry/5/history/",
    ]
    paths += ["entry/5/cup/", "entry/55/"]
    responses = [
        make_response(path, {"from": [id, path]}, snapshot_id=id)
        for id in (1, 2)
        for path in paths
    ]
    update_catalog(payloads(*responses), output)

    def find_endpoints(**filters):
        return [
            endpoint
            for (endpoint,) in rows(
                find_documents(spark, output, 2, **filters), "endpoint"
            )
        ]

    assert find_endpoints(player_id=5) == paths[:1]
    assert find_endpoints(manager_id=5) == paths[1:4]
    assert find_endpoints(manager_id=6) == find_endpoints(manager_id=5, gw=2) == []
    with pytest.raises(ValueError, match="name a player"):
        find_endpoints(gw=1)

    main(["lookup", output, "2", "--manager", "5", "--gameweek", "1"])
    assert re.findall(r"\{.*}", capsys.readouterr().out) == [
        '{"from": [2, "entry/5/event/1/picks/"]}'
    ]
    find_documents(spark, output, 2, player_id=5).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*_bucket#\d+ = \d+", plan)
    assert re.search(
        r"PushedFilters: .*EqualTo\(snapshot_id,2\).*EqualTo\(endpoint,element-summary/5/\)",
        plan,
    )


def test_nested_document_runs_fewer_spark_jobs_than_nesting_levels(spark, output):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    initial_job_ids = set(get_job_ids())
    fields_df = update_catalog(
        payloads(make_response("entry/5/", '{"k": ' * 30 + "7" + "}" * 30)), output
    )
    assert len(set(get_job_ids()) - initial_job_ids) < 30
    assert rows(fields_df, "path number_value") == [
        ("/k" * depth, 7 if depth == 30 else None) for depth in range(31)
    ]
