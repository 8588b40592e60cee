"""Predict the probability that a player's price rises, falls or is unchanged in the next gameweek.

Prices change in steps when form or demand crosses a threshold. A linear model would smooth over these
thresholds, so decision trees are used instead. The last gameweeks of every snapshot are held out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns, coalesce_zero, total
from touchline.models.fitting import Forecast, fit_trees, compute_log_losses
from touchline.operators.partitions import ITEMS_PER_ROW, repartition_by_rows
from touchline.operators.players import PLAYER_KEY
from touchline.operators.selection import deduplicate_appearances
from touchline.operators.skew import SaltingPlan, broadcast_if_small
from touchline.operators.squads import GAMEWEEK_KEY, collect_player_sets
from touchline.storage import checkpoint, saved

HOLDOUT_WEEKS = 3
FORM_WEEKS = (1, 2, 3, 5)

PRICE_MOVE_COLUMNS = {"rise": "p_rise", "fall": "p_fall", "same": "p_same"}

_BASE_COLUMNS = [*PLAYER_KEY, "gw", "previous_price"]


def forecast_price_changes(appearances: DataFrame, picks: DataFrame) -> Forecast:
    """Predict price change probabilities for each holdout ``gw`` whose previous gameweek has a known price.

    Features use earlier gameweeks only. A gameweek's price is the last non-null price among the player's
    matches in that gameweek. ``actual`` is null when ``gw`` has no price, as for the upcoming gameweek;
    such rows are excluded from training and evaluation.
    """
    examples = saved(_build_examples(appearances, picks))
    is_holdout = F.col("held_out")
    label = F.col("move")
    features = examples.drop(*_BASE_COLUMNS, "move", "held_out").columns
    predict = fit_trees(
        examples.filter(~is_holdout), features, label, list(PRICE_MOVE_COLUMNS.values())
    )
    predictions = predict(examples.filter(is_holdout))
    actual = F.get(F.lit(list(PRICE_MOVE_COLUMNS)), label).alias("actual")
    evaluation_df = predictions.unionByName(
        examples.filter(~is_holdout), allowMissingColumns=True
    )
    metrics = compute_log_losses(
        evaluation_df, label, is_holdout, list(PRICE_MOVE_COLUMNS.values())
    )
    return Forecast(
        predictions.select(*_BASE_COLUMNS, actual, *PRICE_MOVE_COLUMNS.values()),
        metrics,
    )


def _build_examples(appearances: DataFrame, picks: DataFrame) -> DataFrame:
    """Return each known price with the next gameweek's ``move`` label and integer features from the weeks before it."""
    last_price = F.max_by("price", F.when(F.isnotnull("price"), F.col("ord")))
    weekly_aggs = alias_columns(
        price=last_price,
        points=total("total_points"),
        minutes=total("minutes_played"),
        matches=F.count("*"),
    )
    weekly_stats = (
        deduplicate_appearances(appearances)
        .groupBy(*PLAYER_KEY, "gw")
        .agg(*weekly_aggs)
    )
    season_window = Window.partitionBy(*PLAYER_KEY).orderBy("gw")

    def value_at_offset(column: str, offset: int) -> Column:
        is_consecutive = (
            F.lead("gw", offset).over(season_window) == F.col("gw") + offset
        )
        return F.when(is_consecutive, F.lead(column, offset).over(season_window))

    def rolling_sum(column: str, span: int) -> Column:
        return F.sum(column).over(season_window.rangeBetween(1 - span, 0))

    features = alias_columns(
        **{
            f"{column}_{span}": rolling_sum(column, span)
            for column in ("points", "matches")
            for span in FORM_WEEKS
        },
        half_hours=F.floor(F.col("minutes") / 30),
        price_level=F.floor(F.col("price") / 5),
        last_move=coalesce_zero(
            F.signum(F.col("price").cast("bigint") - value_at_offset("price", -1))
        ),
        owned=F.floor(F.col("percent_owned") / 10),
        demand=coalesce_zero(
            F.floor((F.col("percent_owned") - value_at_offset("percent_owned", -1)) / 2)
        ),
    )
    next_price = value_at_offset("price", 1)
    current_price = F.col("price")
    label = (
        F.when(next_price > current_price, 0)
        .when(next_price < current_price, 1)
        .when(next_price == current_price, 2)
    )
    example_columns = alias_columns(
        gw=F.col("gw") + 1, previous_price=current_price, move=label
    )
    cutoffs = appearances.groupBy("snapshot_id").agg(
        (F.max("gw") - HOLDOUT_WEEKS).alias("cutoff_gw")
    )
    return (
        weekly_stats.join(
            _compute_ownership_shares(picks, appearances.count()), PLAYER_KEY, "left"
        )
        .withColumn(
            "percent_owned",
            coalesce_zero(F.try_element_at("percent_by_gw", F.col("gw"))),
        )
        .select(*PLAYER_KEY, *example_columns, *features)
        .filter("previous_price IS NOT NULL")
        .join(broadcast_if_small(checkpoint(cutoffs)), "snapshot_id")
        .withColumn("held_out", F.col("gw") > F.col("cutoff_gw"))
        .drop("cutoff_gw")
    )


def _compute_ownership_shares(picks: DataFrame, size: int) -> DataFrame:
    """Return each player's ownership percentage by gameweek. Each squad is counted once, via its first player.

    The result is co-partitioned with an appearances table of ``size`` rows, so joining them needs no shuffle.
    """
    # Colocate each gameweek's squads in one task (a few if it is large) so picks are pre-aggregated before the shuffle.
    salted_squads = SaltingPlan(picks, GAMEWEEK_KEY).split(collect_player_sets(picks))
    partitioned_squads = repartition_by_rows(
        salted_squads, *GAMEWEEK_KEY, "part", size=picks.count() // ITEMS_PER_ROW
    )
    squad_players = partitioned_squads.select(
        *GAMEWEEK_KEY, F.posexplode("players").alias("place", "player_id")
    )
    counts = squad_players.groupBy(*PLAYER_KEY, "gw").agg(
        *alias_columns(owners=F.count("*"), firsts=F.expr("count_if(place = 0)"))
    )
    squad_count = F.sum("firsts").over(Window.partitionBy(*GAMEWEEK_KEY))
    shares = counts.filter("gw IS NOT NULL").withColumn(
        "percent", 100 * F.col("owners") / squad_count
    )
    percent_by_gw = F.map_from_entries(F.collect_list(F.struct("gw", "percent")))
    return (
        repartition_by_rows(shares, *PLAYER_KEY, size=size)
        .groupBy(*PLAYER_KEY)
        .agg(percent_by_gw.alias("percent_by_gw"))
    )
