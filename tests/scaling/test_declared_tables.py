"""Scaling tests for tables with a declared schema. All API responses are synthetic."""

from tests.support import payloads, get_physical_plan, make_response, rows
from touchline.jobs import delivery
from touchline.sources import responses


def test_declared_tables_parse_only_declared_fields_and_match_full_tables():
    records = [
        {"id": 1, "gw": "2", "slot": 2.0, "price": 1.5, "other": [1]},
        {"ID": 5, "was_home": "true"},
        7,
        None,
    ]
    payloads_df = payloads(
        make_response(
            "bootstrap-static/",
            {"teams": records, "elements": records, "events": records},
        ),
        make_response("fixtures/", records),
        make_response("element-summary/1/", {"history": records}),
        make_response("entry/1/event/1/picks/", {"picks": records}),
    )
    changed_snapshots = delivery._prepare_changed_snapshots(
        responses.checked(payloads_df), payloads_df.select("snapshot_id").distinct()
    )
    declared_tables = changed_snapshots.declared_tables()
    full_tables = changed_snapshots.typed_tables(refusing=False)
    for name in ("appearances", "picks", "players", "fixtures"):
        assert "MapType" not in get_physical_plan(declared_tables[name])
        actual = rows(declared_tables[name])
        assert len(actual) == len(records) and actual == rows(
            full_tables[name].select(*declared_tables[name].columns)
        )
