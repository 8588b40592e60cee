"""Per-gameweek summary of finished matches, the top player and manager performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns
from touchline.operators.players import PLAYER_KEY, aggregate_gameweek_points
from touchline.operators.selection import current_results
from touchline.operators.skew import SaltingPlan
from touchline.operators.squads import (
    GAMEWEEK_KEY,
    SQUAD_KEY,
    sum_pick_points,
    with_pick_points,
)


def build_gameweek_review(
    gameweeks: DataFrame,
    fixtures: DataFrame,
    players: DataFrame,
    appearances: DataFrame,
    picks: DataFrame,
    managers: DataFrame,
    manager_gameweeks: DataFrame,
) -> DataFrame:
    """Build one summary row for each gameweek in ``gameweeks``.

    Ties are broken by lowest id. When data is missing, counts are 0 and other metrics are null.
    Only players present in ``players`` earn points. Squads are scored as picked, using every row of
    ``picks``. ``mean_reported`` is the average score reported by the game itself.
    """
    player_points = aggregate_gameweek_points(
        appearances.join(
            players.withColumnRenamed("id", "player_id"), PLAYER_KEY, "left_semi"
        )
    )
    squads = picks.groupBy(*SQUAD_KEY).agg(
        F.collect_list(F.struct("player_id", "multiplier")).alias("places")
    )
    squad_scores = with_pick_points(
        squads, player_points, SaltingPlan(picks)
    ).withColumn("score", sum_pick_points())
    top_manager = F.min_by("manager_id", F.struct(-F.col("score"), "manager_id"))
    aggregation_specs = [
        (
            fixtures.filter("finished").withColumnRenamed("event", "gw"),
            alias_columns(matches=F.count("*")),
        ),
        (
            player_points,
            alias_columns(
                top_player=F.min_by(
                    "player_id", F.struct(-F.col("points"), "player_id")
                )
            ),
        ),
        (
            squad_scores,
            alias_columns(
                squads=F.count("*"), mean_score=F.avg("score"), top_manager=top_manager
            ),
        ),
        (
            current_results(manager_gameweeks),
            alias_columns(mean_reported=F.avg("points")),
        ),
    ]
    review = (
        gameweeks.filter("id IS NOT NULL")
        .selectExpr("snapshot_id", "id AS gw")
        .distinct()
    )
    for df, aggregates in aggregation_specs:
        review = review.join(
            df.groupBy(*GAMEWEEK_KEY).agg(*aggregates), GAMEWEEK_KEY, "left"
        )
    squad_names = managers.selectExpr(
        "snapshot_id", "manager_id AS top_manager", "squad_name AS top_squad_name"
    ).distinct()
    output_columns = [
        "matches",
        "top_player",
        "squads",
        "mean_score",
        "top_manager",
        "top_squad_name",
        "mean_reported",
    ]
    review_with_names = review.join(squad_names, ["snapshot_id", "top_manager"], "left")
    return review_with_names.fillna(0, ["matches", "squads"]).select(
        *GAMEWEEK_KEY, *output_columns
    )
