"""Random test tables that satisfy only the key and NOT NULL constraints.

Values are drawn from small ranges, so ties, duplicates, dangling foreign keys and fixtures with the
same home and away team are common.
"""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import make_arrow_table, at, make_response

SNAPSHOTS = range(-1, 11)
NAMES = ["Ana", "ana", "Aná", " An ", "Ann", "Яна", ""]
TIMES = [
    "2024-08-01T00:00:00Z",
    "2024-08-01T01:00:00+01:00",
    "2024-08-01T00:00:02",
    "soon",
]


class RandomTableGenerator(Random):
    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def number(self, low, high):
        return self.maybe(self.randint(low, high))

    def one_of(self, *values):
        return self.maybe(self.choice(values))

    def several(self, factory, max_size):
        return [
            factory()
            for _ in range(
                self.choice([0, 1, max_size // 2, max_size, max_size, max_size])
            )
        ]

    def subset(self, values):
        return self.sample(
            values, self.choice([0, 1, len(values) - 1, len(values), len(values)])
        )

    def team(self, team_id):
        return {
            "id": team_id,
            "short_name": self.choice("AaBCDEFG"),
            "ord": self.randint(0, 3),
        }

    def gameweek(self, gw):
        schedule = {
            "is_next": self.one_of(True, False, False),
            "deadline_time": self.one_of(*TIMES),
        }
        return {"id": gw, "ord": self.randint(0, 3), **schedule}

    def player(self):
        player_id = self.randint(0, 19)
        names = {
            field: self.one_of(*NAMES)
            for field in ("web_name", "first_name", "second_name")
        }
        position = (
            self.number(0, 5)
            if self.random() < 0.03
            else [1, 2, 3, 4, 2, 3][player_id % 6]
        )
        return {
            "id": player_id,
            "team": self.number(0, 7),
            "element_type": position,
            "now_cost": self.number(-1, 4),
            **names,
        }

    def fixture(self):
        teams = {f"team_{side}": self.randint(0, 7) for side in "ha"}
        scores = {f"team_{side}_score": self.number(-1, 2) for side in "ha"}
        ratings = {f"team_{side}_difficulty": self.number(0, 7) for side in "ha"}
        schedule = {
            "event": self.number(-1, 6),
            "kickoff_time": self.maybe(at(self.randint(-1, 3))),
        }
        finished = self.one_of(True, True, False)
        return {
            "id": self.randint(0, 40),
            "finished": finished,
            **teams,
            **scores,
            **ratings,
            **schedule,
        }

    def appearance(self):
        match = {
            "fixture_id": self.randint(0, 40),
            "gw": self.randint(-1, 6),
            "was_home": self.one_of(True, False),
        }
        stats = {
            field: self.number(-1, 3)
            for field in ("opponent_team", "goals_scored", "assists", "price")
        }
        totals = {
            "minutes_played": self.one_of(-5, 0, 60, 90, 90),
            "total_points": self.one_of(-2, 0, 1, 1, 10),
        }
        return {
            **match,
            **stats,
            **totals,
            "expected_goals": self.one_of("0.5", "2", ".5", "-1", " 1", "NaN"),
        }

    def league(self):
        return self.maybe(
            {
                "id": self.number(0, 12),
                "league_type": self.one_of("private", "Private", "public"),
            }
        )

    def result(self):
        stats = {
            field: self.number(-1, 2)
            for field in ("points", "transfers", "transfers_cost")
        }
        return {
            **stats,
            "chip": self.choice([None, None, None, "", "wildcard", "Wildcard"]),
        }

    def squad(self):
        slots = self.choice(
            [range(1, 16)] * 5 + [range(0, 15), range(1, 18), range(3, 14), range(1, 2)]
        )
        player_ids = (
            self.choices(range(20), k=len(slots))
            if self.random() < 0.1
            else self.sample(range(20), len(slots))
        )
        return [
            {"slot": slot, "player_id": player_id, "multiplier": self.number(-1, 3)}
            | {
                flag: self.maybe(self.random() < 0.08)
                for flag in ("is_captain", "is_vice_captain")
            }
            for slot, player_id in zip(slots, player_ids)
        ]

    def as_json(self, records):
        """Randomly corrupt the records with missing or mistyped fields, non-object elements or a non-array value."""

        def corrupt(record):
            fields = {
                name: self.choice([value] * 12 + [None, "n/a", [1]])
                for name, value in record.items()
            }
            fields = {
                name: self.choice(TIMES) if name == "kickoff_time" else value
                for name, value in fields.items()
            }
            return self.choice(
                [
                    {
                        name: value
                        for name, value in fields.items()
                        if self.random() < 0.95
                    }
                ]
                * 20
                + [None, 3]
            )

        return self.choice(
            [[corrupt(record) for record in records]] * 12 + [None, {}, "[]"]
        )

    def documents(self):
        yield "fixtures/", lambda: self.as_json(self.several(self.fixture, 200))
        yield "bootstrap-static/", lambda: {
            "total_players": self.one_of(5, "many"),
            "game_settings": self.one_of({"budget": 1000, "Budget": None}, {}),
            "teams": self.as_json(
                map(self.team, self.choice([range(7)] * 5 + [[1, 1]]))
            ),
            "elements": self.as_json(self.several(self.player, 12)),
            "events": self.as_json(map(self.gameweek, self.subset(range(5)))),
        }
        for entity_id in self.subset(range(20)):
            sections = ("history", "fixtures", "history_past")
            yield f"element-summary/{entity_id}/", lambda: {
                name: self.history() for name in sections
            }
        for entity_id in range(3):
            yield f"entry/{entity_id}/", lambda: {
                "id": self.maybe(1),
                "country": self.one_of(*NAMES),
                "leagues": self.weeks(),
            }
            yield f"entry/{entity_id}/history/", lambda: {
                name: self.weeks() for name in ("current", "past", "chips")
            }
            for gw in self.subset(range(3)):
                yield f"entry/{entity_id}/event/{gw}/picks/", self.picks_document

    def history(self):
        return self.as_json(self.several(self.appearance, 3))

    def weeks(self):
        return self.as_json(
            self.several(lambda: {"gw": self.number(-1, 3), **self.result()}, 5)
        )

    def picks_document(self):
        return {
            "picks": self.as_json(self.squad()),
            "entry_history": self.maybe(self.result()),
        }

    def snapshot(self):
        """Generate the rows for one snapshot, keyed by table name."""
        manager_gws = [
            (manager_id, gw)
            for manager_id in self.subset(range(12))
            for gw in self.subset(range(-1, 6))
        ]
        return {
            "teams": list(map(self.team, self.subset(range(7)))),
            "gameweeks": list(map(self.gameweek, self.subset(range(-1, 6)))),
            "players": self.several(self.player, 100),
            "fixtures": self.several(self.fixture, 40),
            "appearances": self.several(
                lambda: {"player_id": self.randint(0, 21), **self.appearance()}, 300
            ),
            "managers": [
                {
                    "manager_id": manager_id,
                    "country": self.one_of(*NAMES),
                    "leagues": self.maybe(self.several(self.league, 3)),
                }
                for manager_id in self.subset(range(14))
            ],
            "manager_gameweeks": [
                {
                    "manager_id": manager_id,
                    "gw": gw,
                    "fetched_at": at(second),
                    **self.result(),
                }
                for manager_id, gw in manager_gws
                for second in self.subset(range(3))
            ],
            "picks": [
                {"manager_id": manager_id, "gw": gw, **pick}
                for manager_id, gw in manager_gws
                for pick in self.squad()
            ],
            "payloads": [
                make_response(
                    endpoint,
                    self.one_of(make_body(), make_body(), make_body(), "{"),
                    attempt,
                    self.one_of(200, 200, 200, 429),
                )
                | {
                    "fetched_at": at(self.randint(-70, 70) * 2.5),
                    "stored_at": at(self.randint(0, 120)),
                }
                for endpoint, make_body in self.documents()
                for attempt in self.subset(range(1, 5))
            ],
        }


def write_random_tables(folder: Path, seed: int) -> str:
    generator = RandomTableGenerator(seed)
    snapshots = {snapshot_id: generator.snapshot() for snapshot_id in SNAPSHOTS}
    for snapshot_id, tables in snapshots.items():
        season = {
            "season_id": snapshot_id % 5,
            "start_year": 2022 + snapshot_id % 5 // 2,
        }
        snapshot_row = {
            **season,
            "competition_id": 1,
            "captured_at": at(generator.randint(0, 1)),
        }
        tables["snapshots"] = [snapshot_row] if snapshot_id else []
    for name in snapshots[0]:
        records = [
            {"snapshot_id": snapshot_id, **record}
            for snapshot_id, tables in snapshots.items()
            for record in tables[name]
        ]
        pq.write_table(make_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)
