"""Teams' schedules: playing order, wide grids, and how hard the coming matches are."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import (
    array_count,
    array_sum,
    alias_columns,
    coalesce_zero,
)
from touchline.functions.names import opponent_label, venue
from touchline.operators.calendar import get_next_gameweek
from touchline.operators.matches import (
    TEAM_KEY,
    by_side,
    get_match_results,
    filter_unfinished_fixtures,
    filter_scored_fixtures,
    explode_fixture_sides,
)
from touchline.operators.selection import filter_to_latest_capture, get_listed_teams
from touchline.rules import DRAW_POINTS, WIN_POINTS

# Twenty teams meeting at home and away play this many matches each.
SEASON_SLOTS = 38

# A gameweek without a match is worse than the hardest rating, 5.
BLANK_DIFFICULTY = 6


def build_team_schedule(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Every listed team's matches, played or not, numbered by ``slot`` in playing order.

    Slots are not gameweeks: a double gameweek takes two and a blank one none. Postponed matches
    come last. Teams that share a short name share a schedule.
    """
    for side in ("team_h", "team_a"):
        names = teams.selectExpr(
            "snapshot_id", f"id AS {side}", f"short_name AS {side}_name"
        )
        fixtures = fixtures.join(names, ["snapshot_id", side], "left")
    order = Window.partitionBy("snapshot_id", "team").orderBy(
        F.asc_nulls_last("event"), F.desc("was_home"), "ord"
    )
    return (
        explode_fixture_sides(fixtures)
        .withColumns(
            {
                "team": by_side("team_h_name", "team_a_name"),
                "opponent": by_side("team_a_name", "team_h_name"),
            }
        )
        .filter("team IS NOT NULL")
        .withColumns(
            {
                "slot": F.row_number().over(order).cast("bigint"),
                "opponent": opponent_label("opponent"),
            }
        )
        .select(
            "snapshot_id",
            "team",
            "slot",
            "ord",
            "event",
            "was_home",
            "opponent",
            "difficulty",
        )
    )


def difficulty_grid(
    fixtures: DataFrame, teams: DataFrame, slots: int | None = SEASON_SLOTS
) -> DataFrame:
    """One row per team name, with the difficulty of its k-th match in ``slot_k``. See ``grid``."""
    return pivot_schedule(
        build_team_schedule(fixtures, teams), teams, "difficulty", slots
    )


def opponent_grid(
    fixtures: DataFrame, teams: DataFrame, slots: int | None = SEASON_SLOTS
) -> DataFrame:
    """One row per team name, with the opponent and venue of its k-th match in ``slot_k``. See ``grid``."""
    return pivot_schedule(
        build_team_schedule(fixtures, teams), teams, "opponent", slots
    )


def pivot_schedule(
    schedule: DataFrame, teams: DataFrame, value: str, slots: int | None = SEASON_SLOTS
) -> DataFrame:
    """Spread one column of a ``team_schedule`` over ``slots`` columns, padded with nulls.

    Values past the last column are not dropped: ``further`` joins them with commas. With
    ``slots=None`` the grid is as wide as the longest schedule, which takes a job to find out.
    """
    if slots is None:
        slots = schedule.agg(coalesce_zero(F.max("slot"))).first()[0]
    rows = schedule.groupBy("snapshot_id", "team").agg(
        F.count("*").alias("matches"),
        F.sort_array(F.collect_list(F.struct("slot", value)))[value].alias("cells"),
    )
    names = (
        teams.filter("short_name IS NOT NULL")
        .selectExpr("snapshot_id", "short_name AS team")
        .distinct()
    )
    overflow = f"CAST(slice(cells, {slots + 1}, array_size(cells)) AS ARRAY<STRING>)"
    return names.join(rows, ["snapshot_id", "team"], "left").selectExpr(
        "snapshot_id",
        "team",
        "coalesce(matches, 0) AS matches",
        *[f"get(cells, {index}) AS slot_{index + 1}" for index in range(slots)],
        f"if(matches > {slots}, array_join({overflow}, ',', ''), NULL) AS further",
    )


def get_upcoming_matches(
    fixtures: DataFrame, gameweeks: DataFrame, weeks: int
) -> DataFrame:
    """Both sides of the open matches in the ``weeks`` gameweeks that start with ``next_gw``."""
    dated = filter_unfinished_fixtures(fixtures).join(
        get_next_gameweek(gameweeks), "snapshot_id"
    )
    return explode_fixture_sides(
        dated.filter((F.col("event") - F.col("next_gw")).between(0, weeks - 1))
    )


def summarize_upcoming_matches(
    fixtures: DataFrame, gameweeks: DataFrame, weeks: int
) -> DataFrame:
    """Per team with any ``coming_matches``: how many, how many at home, and how hard on average."""
    figures = alias_columns(
        matches=F.count("*"),
        home_matches=F.count_if("was_home"),
        mean_difficulty=F.avg("difficulty"),
    )
    return (
        get_upcoming_matches(fixtures, gameweeks, weeks)
        .groupBy(*TEAM_KEY)
        .agg(*figures)
    )


def upcoming_difficulty(
    fixtures: DataFrame, teams: DataFrame, gameweeks: DataFrame, weeks: int = 5
) -> DataFrame:
    """Rank each snapshot's teams by how easy their next ``weeks`` gameweeks are."""
    ease = Window.partitionBy("snapshot_id").orderBy(
        F.asc_nulls_last("mean_difficulty"), F.desc("matches"), "team_id"
    )
    return (
        get_listed_teams(teams)
        .drop("team_ord")
        .join(get_next_gameweek(gameweeks), "snapshot_id")
        .join(summarize_upcoming_matches(fixtures, gameweeks, weeks), TEAM_KEY, "left")
        .fillna(0, ["matches", "home_matches"])
        .withColumn("ease_rank", F.row_number().over(ease).cast("bigint"))
    )


def find_blank_double_gameweeks(
    fixtures: DataFrame, teams: DataFrame, gameweeks: DataFrame
) -> DataFrame:
    """The gameweeks in which a team has no match or several, with its number of postponed matches."""
    calendars = gameweeks.groupBy("snapshot_id").agg(
        F.collect_set("id").alias("calendar")
    )
    bookings = (
        explode_fixture_sides(fixtures)
        .groupBy(*TEAM_KEY)
        .agg(F.collect_set(F.struct("event", "id")).alias("booked"))
    )

    def booked_in(gameweek: Column) -> Column:
        return coalesce_zero(
            array_count("booked", lambda match: match["event"].eqNullSafe(gameweek))
        ).cast("bigint")

    return (
        get_listed_teams(teams)
        .join(calendars, "snapshot_id")
        .join(bookings, TEAM_KEY, "left")
        .withColumn("unscheduled", booked_in(F.lit(None)))
        .withColumn("gw", F.explode("calendar"))
        .withColumn("matches", booked_in(F.col("gw")))
        .filter("matches <> 1")
        .selectExpr(
            *TEAM_KEY,
            "gw",
            "matches",
            "if(matches = 0, 'blank', 'double') AS kind",
            "unscheduled",
        )
    )


def find_rotation_pairs(
    fixtures: DataFrame, teams: DataFrame, gameweeks: DataFrame
) -> DataFrame:
    """For each team, the partner that makes the rest of the season easiest when the two are rotated.

    A pair's cost sums the easier of its two matches in each remaining gameweek. Each team scans
    its own league's schedules within one row, so no pairs of teams are shuffled.
    """
    costs = _compute_remaining_difficulty(fixtures, teams, gameweeks)
    league = F.collect_list(F.struct("team_id", "costs")).over(
        Window.partitionBy("snapshot_id")
    )

    def pairing(partner: Column) -> Column:
        cost = array_sum(
            F.zip_with(
                "costs", partner["costs"], lambda own, other: F.least(own, other)
            )
        )
        return F.struct(cost.alias("pair_cost"), partner["team_id"].alias("partner_id"))

    partners = F.filter("league", lambda other: other["team_id"] != F.col("team_id"))
    return (
        costs.withColumn("league", league)
        .filter(F.array_size("league") > 1)
        .withColumn("best", F.array_min(F.transform(partners, pairing)))
        .select(
            *TEAM_KEY,
            "best.partner_id",
            "best.pair_cost",
            array_sum("costs").alias("solo_cost"),
        )
    )


def _compute_remaining_difficulty(
    fixtures: DataFrame, teams: DataFrame, gameweeks: DataFrame
) -> DataFrame:
    """Per listed team, the difficulty of its easiest open match in each remaining gameweek."""
    calendars = (
        gameweeks.join(get_next_gameweek(gameweeks), "snapshot_id")
        .filter("id >= next_gw")
        .groupBy("snapshot_id")
        .agg(F.sort_array(F.collect_set("id")).alias("remaining"))
    )
    ratings = (
        explode_fixture_sides(filter_unfinished_fixtures(fixtures))
        .groupBy(*TEAM_KEY)
        .agg(F.collect_set(F.struct("event", "difficulty")).alias("ratings"))
    )

    def cost(gameweek: Column) -> Column:
        that_week = F.filter("ratings", lambda match: match["event"] == gameweek)
        return F.coalesce(F.array_min(that_week["difficulty"]), F.lit(BLANK_DIFFICULTY))

    rated = (
        get_listed_teams(teams)
        .join(ratings, TEAM_KEY, "left")
        .join(calendars, "snapshot_id")
    )
    return rated.select(*TEAM_KEY, F.transform("remaining", cost).alias("costs"))


def difficulty_calibration(fixtures: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Results by venue and difficulty rating over all seasons, with subtotals under 'all'."""
    counts = alias_columns(
        sides=F.count("*"),
        wins=F.count_if("win"),
        draws=F.count_if("draw"),
        losses=F.count_if("loss"),
        goals=F.sum("gf"),
        clean_sheets=F.count_if(F.col("ga") == 0),
    )
    rating = F.coalesce(F.col("difficulty").cast("string"), F.lit("unknown"))
    sides = get_match_results(
        filter_scored_fixtures(filter_to_latest_capture(fixtures, snapshots))
    )
    cells = sides.groupBy(*alias_columns(venue=venue(), difficulty=rating)).agg(*counts)
    subtotals = cells.cube("venue", "difficulty").agg(
        *[F.sum(name).alias(name) for name in cells.columns[2:]]
    )
    rates = {
        "points_per_match": (WIN_POINTS * F.col("wins") + DRAW_POINTS * F.col("draws"))
        / F.col("sides"),
        "mean_goals": F.col("goals") / F.col("sides"),
        "clean_sheet_share": F.col("clean_sheets") / F.col("sides"),
    }
    return subtotals.fillna("all").withColumns(rates).drop("goals", "clean_sheets")
