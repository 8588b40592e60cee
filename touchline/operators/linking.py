"""Link players across seasons by fuzzy name matching, since ids reset every season and spellings vary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.names import normalize_name, remove_char_at
from touchline.operators.selection import filter_to_latest_capture, deduplicate_players
from touchline.storage import checkpoint

_COMPETITION_YEAR_KEY = ["competition_id", "start_year"]
_NAME_KEY = [*_COMPETITION_YEAR_KEY, "key"]


def link_players_across_seasons(players: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Match each player by name to a record from the competition's previous year, within edit distance 1.

    ``candidates`` counts the players at the smallest ``distance``; ties go to the lowest season
    and id. Names are deduplicated first and compared only if they share a deletion signature
    (the blocking key), which avoids a cross join between seasons.
    """
    full_name = F.concat("first_name", F.lit(" "), "second_name")
    season_players = checkpoint(
        deduplicate_players(filter_to_latest_capture(players, snapshots)).select(
            "season_id",
            "player_id",
            "competition_id",
            "start_year",
            normalize_name(full_name).alias("key"),
        )
    )
    distinct_names = (
        season_players.filter("key IS NOT NULL")
        .groupBy(*_NAME_KEY)
        .agg(
            F.count("*").alias("holders"),
            F.min(F.struct("season_id", "player_id")).alias("previous"),
        )
    )
    current = distinct_names.select(*_NAME_KEY)
    previous = distinct_names.withColumn("start_year", F.col("start_year") + 1)

    exact_matches = current.join(previous, _NAME_KEY).withColumn("distance", F.lit(0))
    fuzzy_matches = _match_within_one_edit(
        current.join(previous, _NAME_KEY, "left_anti"), previous
    ).withColumn("distance", F.lit(1))
    return season_players.join(
        exact_matches.unionByName(fuzzy_matches), _NAME_KEY, "left"
    ).selectExpr(
        "season_id",
        "player_id",
        "previous.season_id AS previous_season_id",
        "previous.player_id AS previous_player_id",
        "distance",
        "coalesce(holders, 0) AS candidates",
    )


def _match_within_one_edit(current: DataFrame, previous: DataFrame) -> DataFrame:
    """For each current name, count previous players at edit distance 1 (``holders``) and pick the lowest season and id."""

    def with_signatures(names: DataFrame) -> DataFrame:
        # Keys one edit apart become equal when at most one character is deleted from each.
        deletions = names.withColumn(
            "cut", F.explode(F.sequence(F.lit(0), F.length("key")))
        )
        return deletions.withColumn(
            "signature", F.xxhash64(remove_char_at("key", "cut"))
        ).drop("cut")

    return (
        with_signatures(current)
        .join(
            with_signatures(previous).withColumnRenamed("key", "previous_key"),
            ["signature", *_COMPETITION_YEAR_KEY],
        )
        .filter(F.levenshtein("key", "previous_key", threshold=1) == 1)
        .dropDuplicates([*_NAME_KEY, "previous_key"])
        .groupBy(*_NAME_KEY)
        .agg(F.sum("holders").alias("holders"), F.min("previous").alias("previous"))
    )
