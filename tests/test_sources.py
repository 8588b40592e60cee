"""Tests for reading and parsing stored responses. All bodies, valid or malformed, are synthetic."""

import json

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    at,
    get_data_dir,
    extra_as_json,
    payloads,
    make_response,
    rows,
    table,
)
from touchline.functions.endpoints import HISTORY, PICKS, PROFILE, SUMMARY
from touchline.operators import histories
from touchline.sources import responses, schemas, season, sections
from touchline.sources.tables import read_table


def test_earliest_valid_attempt_is_used_regardless_of_row_order():
    payloads_df = payloads(
        make_response("bootstrap-static/", {"total_players": 3}, attempt=4),
        make_response("bootstrap-static/", {"total_players": 2}, attempt=3),
        make_response("bootstrap-static/", {"total_players": 2}, attempt=3),
        make_response("bootstrap-static/", '{"total_players": 9', attempt=2),
        make_response("bootstrap-static/", {"total_players": 1}, attempt=1, status=203),
        make_response("bootstrap-static/", {"detail": "Updating"}, snapshot_id=2),
        make_response("bootstrap-static/", None, snapshot_id=3, status=None),
    )
    assert rows(season.total_players(payloads_df)) == [(1, 2), (2, None)]


def test_rejection_reason_is_first_failed_check():
    payloads_df = payloads(
        make_response("element-summary/1/", "{oops", attempt=1, status=404),
        make_response("element-summary/1/", "{oops", attempt=2),
        make_response("element-summary/1/", {"history": []}, attempt=3),
        make_response("element-summary/1/", {"History": []}, attempt=4),
        make_response("element-summary/2/", {"history": {}}),
        make_response("element-summary/2/", {"history": {}}),
        make_response("element-summary/3", {}),
        make_response("entry/1/", {}, status=None),
    )
    assert rows(
        responses.get_rejected_responses(responses.checked(payloads_df)),
        "endpoint attempt reason recovered",
    ) == [
        ("element-summary/1/", 1, "http_status", True),
        ("element-summary/1/", 2, "bad_json", True),
        ("element-summary/1/", 4, "missing_key", True),
        ("element-summary/2/", 1, "missing_key", False),
        ("entry/1/", 1, "http_status", False),
    ]


def test_decode_preserves_position_duplicates_and_undeclared_fields():
    teams = [
        {"short_name": "AAA", "id": 3, "kit": {"home": "red"}},
        None,
        5,
        {"id": 3},
        {"id": "three"},
    ]
    payloads_df = payloads(
        make_response(
            "bootstrap-static/", {"teams": teams, "events": [], "elements": "none"}
        )
    )
    assert rows(
        extra_as_json(season.decode(payloads_df, "teams")), "ord id short_name extra"
    ) == [
        (0, 3, "AAA", '{"kit":{"home":"red"}}'),
        (1, None, None, "{}"),
        (2, None, None, "{}"),
        (3, 3, None, "{}"),
        (4, None, None, "{}"),
    ]
    assert (
        rows(season.decode(payloads_df, "gameweeks"))
        == rows(season.decode(payloads_df, "players"))
        == []
    )


def test_extracted_list_is_smaller_than_its_raw_json():
    fixtures_json = json.dumps(
        [dict.fromkeys(schemas.FIXTURE, number) for number in range(380)]
    )
    lists_df = season.extract_season_lists(
        payloads(make_response("fixtures/", fixtures_json)), "fixtures"
    )
    assert lists_df.toArrow().nbytes < len(fixtures_json)
    assert rows(lists_df.select(season.list_length("fixtures"))) == [(380,)]


def test_snapshots_with_missing_list_or_duplicate_team_id_are_rejected():
    def make_snapshot(snapshot_id, teams, fixtures):
        return [
            make_response(
                "bootstrap-static/", {"teams": teams}, snapshot_id=snapshot_id
            ),
            make_response("fixtures/", fixtures, snapshot_id=snapshot_id),
        ]

    payloads_df = payloads(
        *make_snapshot(1, [{"id": 1}, {}, {}], []),
        *make_snapshot(2, [{"id": 1}, {"id": 1}], []),
        *make_snapshot(3, None, []),
        *make_snapshot(4, [], {"detail": "Updating"}),
        make_response("entry/1/", {}, snapshot_id=5),
    )
    assert rows(
        season.validate_season_lists(payloads_df, "teams", "fixtures"),
        "snapshot_id refusal",
    ) == [
        (1, None),
        (2, "repeated_team_id"),
        (3, "missing_teams"),
        (4, "missing_fixtures"),
        (5, "missing_teams"),
    ]


def test_each_manager_document_is_read_by_one_parser():
    leagues = [{"id": 10**17 + 1, "name": "Cup", "league_type": "private"}]
    payloads_df = payloads(
        make_response(
            "entry/7/",
            {"id": 8, "squad_name": " ⚽ ", "leagues": leagues, "motto": "Up"},
        ),
        make_response(
            "entry/7/history/",
            {"current": [{"gw": 1, "points": 50}], "cups": [{"stage": 2}]},
        ),
        make_response(
            "entry/7/event/2/picks/",
            {"entry_history": {"points": 61}, "picks": [{"slot": 1, "gw": 9}]},
        ),
    )
    profiles_df = sections.parse_profiles(responses.documents(payloads_df, PROFILE))
    assert rows(
        extra_as_json(profiles_df), "manager_id squad_name league_count leagues extra"
    ) == [(7, " ⚽ ", 1, leagues, '{"motto":"Up"}')]
    history_df = responses.documents(payloads_df, HISTORY)
    assert rows(
        sections.section(history_df, HISTORY, "current"), "manager_id gw points"
    ) == [(7, 1, 50)]
    assert rows(
        sections.section(history_df, HISTORY, "cups", {"stage": "int"}),
        "manager_id stage",
    ) == [(7, 2)]
    picks_df = sections.parse_picks(responses.documents(payloads_df, PICKS))
    assert rows(picks_df, "manager_id gw slot points active_chip") == [
        (7, 2, 1, 61, None)
    ]


def test_gameweek_results_include_chip_from_same_document():
    current = [{"gw": 1, "points": 5}, {"gw": 2}, {"gw": 2, "points": 7}, {}]
    history = {"current": current, "chips": [{"gw": 2, "chip": "x"}]}
    payloads_df = payloads(
        make_response("entry/7/history/", history),
        make_response("entry/8/history/", history),
    )
    results_df = sections.parse_gameweek_results(
        responses.documents(payloads_df.filter(HISTORY.only(manager_id=7)), HISTORY)
    )
    assert results_df.dtypes == table("manager_gameweeks").dtypes
    assert rows(results_df, "manager_id gw points chip fetched_at") == [
        (7, 1, 5, None, at(1)),
        (7, 2, 7, "x", at(1)),
    ]


@pytest.fixture
def summaries():
    return payloads(
        make_response(
            "element-summary/10/",
            {"history": [{"a": 1, "player_id": 99}, {"a": 1.5, "b": None}, {}, 4]},
        ),
        make_response("element-summary/11/", {"detail": "Updating"}),
        make_response(
            "element-summary/11/", {"history": [{"b": "x", "a": "2"}]}, attempt=2
        ),
        make_response("element-summary/12/", {"history": []}),
        make_response("element-summary/13/", None, status=503),
        make_response("element-summary/13/", None, status=503),
        make_response("element-summary/77/", {"history": [{"c": True}]}),
    )


def test_histories_are_merged_by_field_name_for_listed_players(summaries):
    documents_df = responses.documents(summaries, SUMMARY)
    field_types = {
        field.name: field.dataType.simpleString()
        for field in histories.infer_history_schema(documents_df)
    }
    assert field_types == {
        "a": "string",
        "b": "string",
        "c": "boolean",
        "player_id": "bigint",
    }
    players_df = table("players", [{"id": id} for id in (10, 10, 11, 12, 13)])
    assert rows(
        histories.extract_history_with_all_fields(documents_df, players_df).drop(
            "snapshot_id"
        )
    ) == [
        (10, 0, "1", None),
        (10, 1, "1.5", None),
        (10, 2, None, None),
        (10, 3, None, None),
        (11, 0, "2", "x"),
    ]


def test_wide_schema_with_conflicting_field_names_is_writable_to_parquet(spark, output):
    conflicting_fields = {
        "gw": 1,
        "GW": 2,
        "gw_2": 3,
        "ord": 4,
        "extra": 5,
        "snapshot_id": 6,
        "a.b `c`": 7,
        "": 8,
        "record": [9],
    }
    filler_fields = {f"field{number}": number for number in range(1001)}
    payloads_df = payloads(
        make_response(
            "element-summary/1/", {"history": [conflicting_fields | filler_fields]}
        ),
        make_response("element-summary/2/", {"history": [{"unlisted": 1}]}),
    )
    history_df = histories.extract_history_with_all_fields(
        responses.documents(payloads_df, SUMMARY), table("players", [{"id": 1}])
    )
    history_df.write.parquet(output)
    renamed_fields = {
        "gw": 1,
        "GW_3": 2,
        "gw_2": 3,
        "ord_2": 4,
        "extra": 5,
        "snapshot_id_2": 6,
        "a.b `c`": 7,
        "_2": 8,
    }
    expected = (
        {"snapshot_id": 1, "player_id": 1, "ord": 0, "record": [9]}
        | renamed_fields
        | filler_fields
    )
    assert spark.read.parquet(output).toArrow().to_pylist() == [expected]


def test_nested_history_fields_become_structs_and_arrays_merged_across_players():
    history_a = [
        {"shots": [{"minute": 3, "xg": 0.25}], "cards": {"red": False}},
        {"shots": []},
    ]
    history_b = [
        {
            "shots": [{"minute": 9.0, "xg": 1, "foot": "left"}, None],
            "cards": {"at": [[1], [2, 3]]},
        }
    ]
    payloads_df = payloads(
        *[
            make_response(f"element-summary/{id}/", {"history": history})
            for id, history in ((1, history_a), (2, history_b))
        ]
    )
    history_df = histories.extract_history_with_all_fields(
        histories.select_history_documents(payloads_df),
        table("players", [{"id": 1}, {"id": 2}]),
    )
    assert history_df.dtypes[3:] == [
        ("cards", "struct<at:array<array<bigint>>,red:boolean>"),
        ("shots", "array<struct<foot:string,minute:bigint,xg:double>>"),
    ]
    assert rows(history_df.drop("snapshot_id")) == [
        (1, 0, {"at": None, "red": False}, [{"foot": None, "minute": 3, "xg": 0.25}]),
        (1, 1, None, []),
        (
            2,
            0,
            {"at": [[1], [2, 3]], "red": None},
            [{"foot": "left", "minute": 9, "xg": 1.0}, None],
        ),
    ]


def test_empty_history_is_not_reported_as_missing(summaries):
    players_df = table(
        "players", [{"id": id, "web_name": f"P{id}"} for id in (10, 11, 12, 13, 14)]
    )
    assert rows(histories.find_missing_histories(summaries, players_df)) == [
        (1, 13, "P13", 1),
        (1, 14, "P14", 0),
    ]


def test_field_profile_counts_only_objects_including_empty_ones(summaries):
    assert rows(
        histories.profile_history_fields(responses.documents(summaries, SUMMARY))
    ) == [
        (1, "a", 3, 0, 2, "number,string"),
        (1, "b", 2, 1, 3, "string"),
        (1, "c", 1, 0, 4, "boolean"),
        (1, "player_id", 1, 0, 4, "number"),
    ]


def test_json_lines_are_read_with_the_declared_schema(spark, setting, tmp_path):
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    record = {
        "snapshot_id": 1,
        "endpoint": "fixtures/",
        "attempt": 1,
        "fetched_at": "2024-08-01T00:00:05",
        "more": 1,
    }
    path = tmp_path / "payloads.jsonl"
    path.write_text(json.dumps(record) + "\n")
    assert rows(read_table(spark, str(tmp_path), "payloads")) == [
        (1, "fixtures/", 1, None, None, at(5), None)
    ]

    path.write_text(json.dumps(record)[:-9] + "\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_table(spark, str(tmp_path), "payloads").collect()


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="picks.parquet"):
        read_table(spark, str(tmp_path), "picks")


def test_bodies_are_parsed_once_and_filters_are_pushed_down(spark, setting, capsys):
    setting("spark.sql.maxMetadataStringLength", 1000)
    documents_df = responses.documents(
        read_table(spark, get_data_dir("sf0.001"), "payloads"), SUMMARY
    )
    sections.section(documents_df, SUMMARY, "history").explain()
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1
    assert plan.count("Exchange") == 1
    assert "EqualNullSafe(status,200)" in plan
    assert "StringStartsWith(endpoint,element-summary/)" in plan
    assert "stored_at" not in plan


def test_history_documents_contain_only_the_history_field():
    history = [{"gw": 1, "note": "2", "parts": [1.5, None], "was_home": True}, 7]
    payloads_df = payloads(
        make_response("element-summary/1/", {"fixtures": []}),
        make_response(
            "element-summary/1/",
            {"fixtures": [{"gw": 2}], "history": history, "news": "x"},
            attempt=2,
        ),
        make_response("element-summary/2/", {"history": []}),
    )
    actual = rows(
        histories.select_history_documents(payloads_df).selectExpr(
            "player_id", "to_json(doc)"
        )
    )
    assert [(id, json.loads(doc)) for id, doc in actual] == [
        (1, [{"history": history}]),
        (2, [{"history": []}]),
    ]
