"""Exact set similarity join that finds identical or similar squads without comparing all pairs of managers.

Identical squads are first deduplicated into one lineup. Candidate pairs are then generated by prefix filtering
(Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012), with players sorted by ascending frequency.
If a lineup can have up to ``spare`` players that a similar lineup lacks, their first ``depth`` shared players
lie within its first ``spare + depth``. Each combination of ``depth`` players from that prefix is a
signature, and similar lineups always share at least one. The depth grows with the number of lineups in a
gameweek, which limits false positive candidates to a few per lineup.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import bind_once, alias_columns
from touchline.operators.partitions import ITEMS_PER_ROW, repartition_by_rows
from touchline.operators.players import PLAYER_KEY
from touchline.operators.skew import (
    SaltingPlan,
    broadcast_if_small,
    explode_shards,
    shard,
    repartition_by_keys,
)
from touchline.operators.squads import GAMEWEEK_KEY, collect_player_sets
from touchline.storage import checkpoint, saved

MIN_SIGNATURE_DEPTH = 2
MAX_SIGNATURE_DEPTH = 10

# Combinations grow rapidly with slack (unshared players allowed), so oversized squads use single-player signatures.
MAX_SLACK = 5

# Split each lineup's managers into this many blocks so that their pairs are written by many tasks.
BLOCKS_PER_LINEUP = 256

# Target number of lineups per shard when self-joining on a signature.
LINEUPS_PER_PART = 256


def find_similar_squads(
    picks: DataFrame, threshold: Fraction = Fraction(3, 4), depth: int | None = None
) -> DataFrame:
    """Find manager pairs in each gameweek whose squads have a Jaccard similarity of at least ``threshold``.

    ``depth`` overrides the signature depth, which affects performance but not the result. Output size is
    quadratic in the size of a group of identical squads, whereas ``find_duplicate_squads`` is linear.
    """
    estimated_rows = picks.count() // ITEMS_PER_ROW
    squads = collect_player_sets(picks).withColumn(
        "block", shard(F.lit(BLOCKS_PER_LINEUP), "manager_id")
    )
    blocks = checkpoint(
        repartition_by_rows(
            squads, *GAMEWEEK_KEY, "players", "block", size=estimated_rows
        )
        .groupBy(*GAMEWEEK_KEY, "players", "block")
        .agg(F.collect_list("manager_id").alias("managers"))
        .withColumn("lineup", F.xxhash64(*GAMEWEEK_KEY, "players"))
    )
    signature_matches = _meetings(
        _generate_signatures(blocks, threshold, depth, estimated_rows)
    )
    block_sizes = repartition_by_rows(
        blocks.select("lineup", F.array_size("managers").alias("members")),
        "lineup",
        size=estimated_rows,
    )
    duplicates = (
        block_sizes.groupBy("lineup")
        .agg(F.sum("members").alias("copies"))
        .filter("copies > 1")
    )
    candidates = repartition_by_rows(
        saved(signature_matches.union(duplicates.select("lineup", "lineup"))),
        "lineup_a",
        "lineup_b",
    ).distinct()

    def build_join_side(suffix: str) -> DataFrame:
        non_key_cols = [
            column for column in blocks.columns if column not in GAMEWEEK_KEY
        ]
        return blocks.withColumnsRenamed(
            {column: f"{column}_{suffix}" for column in non_key_cols}
        )

    union_size = F.expr("array_size(players_a) + array_size(players_b) - shared")
    similar_blocks = (
        candidates.join(
            repartition_by_rows(build_join_side("a"), "lineup_a", size=estimated_rows),
            "lineup_a",
        )
        .join(
            repartition_by_rows(
                build_join_side("b"), *GAMEWEEK_KEY, "lineup_b", size=estimated_rows
            ),
            [*GAMEWEEK_KEY, "lineup_b"],
        )
        .withColumn(
            "shared",
            F.array_size(F.array_intersect("players_a", "players_b")).cast("bigint"),
        )
        .filter(
            F.col("shared") * threshold.denominator >= union_size * threshold.numerator
        )
        .withColumn("similarity", F.col("shared") / union_size)
    )
    # Blocks are never empty. Plain explode would add a non-empty filter, from which Spark builds a needless Bloom filter.
    return (
        repartition_by_keys(similar_blocks, "lineup_a", "block_a", "block_b")
        .withColumn("one", F.explode_outer("managers_a"))
        .withColumn("other", F.explode_outer("managers_b"))
        .filter("lineup_a <> lineup_b OR one < other")
        .selectExpr(
            *GAMEWEEK_KEY,
            "least(one, other) AS manager_a",
            "greatest(one, other) AS manager_b",
            "shared",
            "similarity",
        )
    )


def find_duplicate_squads(picks: DataFrame) -> DataFrame:
    """Find managers with identical squads, with each group's lowest manager ID (``group_id``) and ``group_size``."""
    squads = checkpoint(
        collect_player_sets(picks).withColumn(
            "lineup", F.xxhash64(*GAMEWEEK_KEY, "players")
        )
    )
    lineup_keys = ["lineup", *GAMEWEEK_KEY, "players"]
    groups = squads.groupBy(*lineup_keys).agg(
        F.min("manager_id").alias("group_id"), F.count("*").alias("group_size")
    )
    duplicates = SaltingPlan(squads, ["lineup"]).join(
        squads, groups.filter("group_size > 1"), lineup_keys
    )
    return duplicates.select(*GAMEWEEK_KEY, "manager_id", "group_id", "group_size")


def _meetings(signed: DataFrame) -> DataFrame:
    """Return candidate lineup pairs, with one row for each signature a pair shares.

    To avoid skew, lineups with a frequent signature are sharded, and each pair of shards gets its own
    join key. This limits each key to a few hundred lineups on either side.
    """
    signed = saved(signed)
    row_count = signed.count()
    by_signature = repartition_by_rows(signed, "signature", size=row_count).groupBy(
        "signature"
    )
    shard_counts = by_signature.agg(
        F.ceil(F.count("*") / LINEUPS_PER_PART).alias("parts")
    )
    signatures = signed.join(
        broadcast_if_small(checkpoint(shard_counts.filter("parts > 1"))),
        "signature",
        "left",
    )
    num_shards = F.coalesce("parts", F.lit(1))
    join_keys = ["signature", "part_a", "part_b"]

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        shard_cols = alias_columns(
            **{
                f"part_{suffix}": shard(num_shards, "lineup"),
                f"part_{other_suffix}": explode_shards(num_shards),
            }
        )
        return repartition_by_rows(
            signatures.select(
                "signature", F.col("lineup").alias(f"lineup_{suffix}"), *shard_cols
            ),
            *join_keys,
            size=row_count,
        )

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("shuffle_hash"), join_keys)
        .filter("lineup_a < lineup_b")
        .drop(*join_keys)
    )


def _build_signature_params(blocks: DataFrame, depth: int | None) -> DataFrame:
    """Return each gameweek's distinct squad ``sizes``, signature ``depth`` and players sorted rarest first (``by_rarity``).

    ``masks[spare]`` holds a bitmask for each combination of ``depth`` positions out of the first ``spare + depth``.
    """
    player_order = (
        blocks.select("snapshot_id", F.explode("players").alias("player_id"))
        .groupBy(*PLAYER_KEY)
        .count()
        .groupBy("snapshot_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "player_id")))[
                "player_id"
            ].alias("by_rarity")
        )
    )
    default_depth = F.expr(
        f"least(greatest(round(log10(count(*))), {MIN_SIGNATURE_DEPTH}), {MAX_SIGNATURE_DEPTH})"
    )
    gameweek_params = blocks.groupBy(*GAMEWEEK_KEY).agg(
        F.collect_set(F.array_size("players")).alias("sizes"),
        (default_depth if depth is None else F.lit(depth)).cast("int").alias("depth"),
    )
    masks_sql = f"""
        transform(sequence(0, {MAX_SLACK}), spare ->
            filter(sequence(1, shiftleft(1, spare + depth) - 1), mask -> bit_count(mask) = depth))
    """
    return gameweek_params.withColumn("masks", F.expr(masks_sql)).join(
        player_order, "snapshot_id"
    )


def _generate_signatures(
    blocks: DataFrame, threshold: Fraction, depth: int | None, weight: int
) -> DataFrame:
    """Return one row per ``lineup`` and ``signature``. ``weight`` is the size of ``blocks`` in equivalent narrow rows."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = F.array_size("players")
    slack = F.col("spare")
    prefix_length = F.col("spare") + F.col("depth")

    def is_oversized(squad_size: Column) -> Column:
        return squad_size - F.ceil(squad_size * numerator / denominator) > MAX_SLACK

    def hash_combinations(prefix: Column) -> Column:
        # A mask may extend past the end of a very small squad; the truncated combination is also a signature.
        masks = F.get("masks", slack)
        return F.transform(
            masks,
            lambda mask: F.xxhash64(
                F.filter(prefix, lambda _, i: F.bit_get(mask, i) == 1)
            ),
        )

    compatible_sizes = F.filter(
        "sizes",
        lambda other: F.least(size, other) * denominator
        >= F.greatest(size, other) * numerator,
    )
    min_overlap = F.ceil(
        (size + F.array_min("partner_sizes")) * numerator / (numerator + denominator)
    )
    sorted_players = F.array_intersect("by_rarity", "players")
    signatures = F.concat(
        F.when(
            ~is_oversized(size),
            bind_once(F.slice(sorted_players, 1, prefix_length), hash_combinations),
        ).otherwise(F.array()),
        F.when(
            is_oversized(F.array_max("partner_sizes")),
            F.slice(sorted_players, 1, slack + 1),
        ).otherwise(F.array()),
    )
    lineups = repartition_by_rows(
        blocks.select(*GAMEWEEK_KEY, "lineup", "players"), "lineup", size=weight
    ).distinct()
    return (
        SaltingPlan(blocks)
        .join(
            lineups,
            _build_signature_params(blocks, depth),
            GAMEWEEK_KEY,
            "left",
            spread_by=["lineup"],
        )
        .withColumn("partner_sizes", compatible_sizes)
        .withColumn("spare", (size - min_overlap).cast("int"))
        .withColumn("choice", F.explode(signatures))
        .select("lineup", F.xxhash64(*GAMEWEEK_KEY, "choice").alias("signature"))
    )
