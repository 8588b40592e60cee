"""Transfer search for ``transfer_plan``, run on one shard of managers at a time.

A squad is fifteen player pool indexes ordered by type. Each week, every manager greedily applies the
transfer, or pair of transfers, that adds the most points over the remaining weeks, as long as it is free
or worth its cost. A pair may downgrade an expensive player to fund an upgrade elsewhere.

Fast estimates prune nearly all candidates first, so only a few squads and pairs are scored in full.
"""

from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.rules import (
    MIN_STARTERS,
    GOALKEEPER,
    MAX_FREE_TRANSFERS,
    SQUAD_POSITION_QUOTAS,
    SQUAD_SIZE,
    NUM_STARTERS,
    MAX_PLAYERS_PER_TEAM,
    TRANSFER_COST,
)

# A paid transfer could often wait a week and be free, so the search tries several minimum-gain
# thresholds and keeps the best plan for each manager.
PAID_TRANSFER_THRESHOLDS = (3 * TRANSFER_COST, 1.75 * TRANSFER_COST, TRANSFER_COST)

SLOT_TYPES = np.repeat(
    list(SQUAD_POSITION_QUOTAS), list(SQUAD_POSITION_QUOTAS.values())
)

_EPSILON = 1e-9
# Estimates differ from full scores only by rounding error, which is far below this fraction of the highest score.
_ROUNDING_TOLERANCE = 1e-13


class PlayerPool(NamedTuple):
    """A snapshot's player attributes by pool index. Players of type 0 cannot be bought or sold."""

    types: np.ndarray
    teams: np.ndarray
    prices: np.ndarray
    forecast: np.ndarray

    @classmethod
    def of(cls, players: pa.Table) -> Self:
        columns = (
            players["element_type"],
            pc.rank(players["team_id"], tiebreaker="dense"),
            players["now_cost"],
        )
        return cls(
            *(np.array(column, np.int64) for column in columns),
            np.stack(players["forecast"].to_numpy())
        )


class TransferPlans(NamedTuple):
    """Squad, forecast points, transfer count, transfer cost and bank balance, indexed by manager and week."""

    squads: np.ndarray
    points: np.ndarray
    transfers: np.ndarray
    costs: np.ndarray
    banks: np.ndarray


class _ManagerState(NamedTuple):
    """Per-manager state that is fixed within a week. ``prices`` and ``is_new`` (0 or 1) also have a player axis."""

    wealth: np.ndarray
    free: np.ndarray
    prices: np.ndarray
    is_new: np.ndarray
    bar: np.ndarray


class _ReplacementIndex(NamedTuple):
    """Each slot paired with each player of its type, cheapest first. ``merit`` increases by slot, then by value."""

    place: np.ndarray
    player: np.ndarray
    merit: np.ndarray


class _CandidateTransfers(NamedTuple):
    """Transfers sorted by ``squad`` and ``place``. Those sharing a ``claim`` compete for a player or a team's last slot.

    Applied alone, a transfer costs ``outlay`` and leaves a balance of ``left``. It adds ``charge`` to the points
    the week's transfers must gain, for a total of ``owed``; a negative total means free transfers remain.
    """

    squad: np.ndarray
    place: np.ndarray
    player: np.ndarray
    claim: np.ndarray
    outlay: np.ndarray
    left: np.ndarray
    charge: np.ndarray
    owed: np.ndarray

    def at(self, indexes: np.ndarray) -> Self:
        return self._make(column[indexes] for column in self)


def lineup_points(points: np.ndarray) -> np.ndarray:
    """Return the score of the best valid lineup, including the captain bonus. The first axis is the squad slot.

    The lineup is the squad minus the bench: the lower-scoring goalkeeper and the three lowest-scoring
    outfield players not needed to meet the formation minimums.
    """
    bench_candidates = {
        element_type: _elementwise_k_smallest(
            points[SLOT_TYPES == element_type],
            SQUAD_POSITION_QUOTAS[element_type] - min_starters,
        )
        for element_type, min_starters in MIN_STARTERS.items()
    }
    goalkeepers = bench_candidates.pop(GOALKEEPER)
    outfield = _elementwise_k_smallest(
        chain(*bench_candidates.values()), SQUAD_SIZE - NUM_STARTERS - len(goalkeepers)
    )
    return points.sum(axis=0) - sum(goalkeepers) - sum(outfield) + points.max(axis=0)


def _elementwise_k_smallest(
    arrays: Iterable[np.ndarray], count: int
) -> list[np.ndarray]:
    """Return the element-wise ``count`` smallest values of a few arrays; much faster than many tiny sorts."""
    smallest = []
    for array in arrays:
        for index, current in enumerate(smallest):
            smallest[index], array = np.minimum(current, array), np.maximum(
                current, array
            )
        smallest = [*smallest, array][:count]
    return smallest


def find_best_plans(
    pool: PlayerPool,
    squads: np.ndarray,
    budgets: np.ndarray,
    free_transfers: np.ndarray,
    prices: np.ndarray | None = None,
) -> TransferPlans:
    """Return each manager's plan with the highest net points across all ``PAID_TRANSFER_THRESHOLDS``.

    ``prices`` holds, by manager and pool index, the selling price of owned players and the purchase price of
    the rest; it defaults to the pool's prices. ``budgets`` is each squad's selling value plus the bank balance.
    """
    if prices is None:
        prices = np.tile(pool.prices, (len(squads), 1))
    num_thresholds = len(PAID_TRANSFER_THRESHOLDS)
    managers = np.arange(len(squads))
    rows = np.tile(managers, num_thresholds)
    thresholds = np.repeat(PAID_TRANSFER_THRESHOLDS, len(squads))
    plans = _plan_with_threshold(
        pool,
        squads[rows],
        budgets[rows],
        free_transfers[rows],
        prices[rows],
        thresholds,
    )
    best_idx = (
        (plans.points - plans.costs)
        .sum(axis=1)
        .reshape(num_thresholds, -1)
        .argmax(axis=0)
    )
    return TransferPlans(
        *[values[best_idx * len(squads) + managers] for values in plans]
    )


def _plan_with_threshold(
    pool: PlayerPool,
    squads: np.ndarray,
    budgets: np.ndarray,
    free_transfers: np.ndarray,
    prices: np.ndarray,
    bar: np.ndarray,
) -> TransferPlans:
    weekly_results = []
    rows = np.arange(len(squads))[:, None]
    for week in range(pool.forecast.shape[1]):
        is_new = np.ones(prices.shape, np.int8)
        squads = squads.copy()
        is_new[rows, squads] = 0
        # A sale can be reverted within the same week. After that, buying the player back costs the full price.
        prices = np.where(is_new, pool.prices, prices)
        active = np.arange(len(squads))
        replacements = _build_replacement_index(pool, week)
        while len(active):
            state = _ManagerState(
                budgets[active],
                free_transfers[active],
                prices[active],
                is_new[active],
                bar[active],
            )
            options = _find_best_transfers(
                pool, replacements, squads[active], state, week
            )
            paid_transfers = np.maximum(
                is_new[rows[active], options].sum(axis=2) - state.free, 0
            )
            net_points = (
                lineup_points(pool.forecast[options.T, week:]).sum(axis=-1).T
                - state.bar * paid_transfers
            )
            net_points[0] += _EPSILON * (1 + np.abs(net_points[0]))
            best_options = net_points.argmax(axis=0)
            squads[active] = options[best_options, np.arange(len(active))]
            active = active[best_options > 0]
        transfers = is_new[rows, squads].sum(axis=1)
        costs = TRANSFER_COST * np.maximum(transfers - free_transfers, 0)
        bank = budgets - prices[rows, squads].sum(axis=1)
        weekly_results.append(
            (
                squads,
                lineup_points(pool.forecast[squads.T, week]),
                transfers,
                costs,
                bank,
            )
        )
        free_transfers = np.minimum(
            np.maximum(free_transfers - transfers, 0) + 1, MAX_FREE_TRANSFERS
        )
    return TransferPlans(*[np.stack(values, axis=1) for values in zip(*weekly_results)])


def _find_best_transfers(
    pool: PlayerPool,
    replacements: _ReplacementIndex,
    squads: np.ndarray,
    state: _ManagerState,
    week: int,
) -> np.ndarray:
    """Return each squad as is, after its best single transfer, and after its best pair; unchanged if none is valid."""
    remaining_forecast = pool.forecast[:, week:]
    options = np.stack([squads] * 3)
    total_points = remaining_forecast.sum(axis=1)
    candidates = _generate_candidate_transfers(pool, replacements, squads, state)
    if not len(candidates.squad):
        return options
    # Break ties in favour of the candidate that leaves the stronger bench.
    tiebreaker = _EPSILON * (
        total_points[candidates.player]
        - total_points[squads[candidates.squad, candidates.place]]
    )
    tolerance = (
        _ROUNDING_TOLERANCE
        * SQUAD_SIZE
        * (np.abs(remaining_forecast).max(axis=0).sum() + state.bar.max())
    )
    shortlist = np.flatnonzero(
        _could_be_best(
            candidates,
            _estimate_squad_points(remaining_forecast, squads, candidates) + tiebreaker,
            tolerance,
        )
    )
    candidates = candidates.at(shortlist)
    trial_squads = np.where(
        np.arange(SQUAD_SIZE)[:, None] == candidates.place,
        candidates.player,
        squads[candidates.squad].T,
    )
    projected_points = (
        lineup_points(remaining_forecast.take(trial_squads, axis=0)).sum(axis=-1)
        + tiebreaker[shortlist]
    )

    pair_counts = (
        np.searchsorted(candidates.squad, candidates.squad, side="right")
        - np.arange(len(shortlist))
        - 1
    )
    first = np.repeat(np.arange(len(shortlist)), pair_counts)
    second = (
        first
        + 1
        + np.arange(len(first))
        - (np.cumsum(pair_counts) - pair_counts)[first]
    )
    single_scores = _score_single_transfers(candidates, projected_points)
    pair_scores = _score_transfer_pairs(
        candidates.at(first),
        candidates.at(second),
        projected_points[first] + projected_points[second],
    )
    for option, scores, members in (
        (1, single_scores, [np.arange(len(shortlist))]),
        (2, pair_scores, [first, second]),
    ):
        best_idx = np.unique(_argmax_by_squad(candidates.squad[members[0]], scores))
        for member in members:
            selected = member[best_idx[scores[best_idx] > -np.inf]]
            options[option, candidates.squad[selected], candidates.place[selected]] = (
                candidates.player[selected]
            )
    return options


def _score_single_transfers(
    candidates: _CandidateTransfers, projected_points: np.ndarray
) -> np.ndarray:
    return np.where(
        candidates.left >= 0, projected_points - np.maximum(candidates.owed, 0), -np.inf
    )


def _score_transfer_pairs(
    first: _CandidateTransfers, other: _CandidateTransfers, projected_points: np.ndarray
) -> np.ndarray:
    """Score transfer pairs from ``projected_points``, the sum of the two transfers' individual projections."""
    is_compatible = (
        (first.place != other.place)
        & (first.player != other.player)
        & (first.claim != other.claim)
    )
    return np.where(
        is_compatible & (other.outlay <= first.left),
        projected_points - np.maximum(first.owed + other.charge, 0),
        -np.inf,
    )


def _argmax_by_squad(squad: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """For each score, return the index of its squad's first maximum. ``scores`` must be sorted by ``squad``."""
    sizes = np.bincount(squad)
    sizes = sizes[sizes > 0]
    starts = np.cumsum(sizes) - sizes
    max_idx = np.flatnonzero(
        scores == np.repeat(np.maximum.reduceat(scores, starts), sizes)
    )
    return np.repeat(max_idx[np.searchsorted(max_idx, starts)], sizes)


def _estimate_squad_points(
    remaining_forecast: np.ndarray, squads: np.ndarray, candidates: _CandidateTransfers
) -> np.ndarray:
    """Estimate each candidate's squad points over the remaining weeks, exact up to rounding error.

    A player contributes their points above the lineup threshold, plus their points above the captain threshold.
    """
    points = remaining_forecast.T.take(squads, axis=1)
    flat_slot_idx = candidates.squad * SQUAD_SIZE + candidates.place
    thresholds = (
        _compute_lineup_thresholds(points),
        _kth_smallest_excluding(points, np.sort(points), SQUAD_SIZE - 1),
    )
    baseline = lineup_points(points.T).sum(axis=1)[:, None] - sum(
        np.maximum(points, threshold) for threshold in thresholds
    ).sum(axis=0)
    estimates = baseline.take(flat_slot_idx)
    for week, forecast in enumerate(remaining_forecast.T):
        incoming_points = forecast.take(candidates.player)
        for threshold in thresholds:
            estimates += np.maximum(
                incoming_points, threshold[week].take(flat_slot_idx)
            )
    return estimates


def _compute_lineup_thresholds(points: np.ndarray) -> np.ndarray:
    """Return the points the player in each slot (last axis) needs to make the starting lineup."""
    thresholds = {}
    bench_candidates = {}
    excluded = {}
    for element_type, quota in SQUAD_POSITION_QUOTAS.items():
        type_points = points[..., SLOT_TYPES == element_type]
        max_benched = quota - MIN_STARTERS[element_type]
        sorted_points = np.sort(type_points)
        thresholds[element_type] = _kth_smallest_excluding(
            type_points, sorted_points, max_benched
        )
        if element_type != GOALKEEPER:
            bench_candidates[element_type] = sorted_points[..., :max_benched]
            excluded[element_type] = np.minimum(
                type_points, sorted_points[..., max_benched - 1, None]
            )
    sorted_points = np.sort(np.concatenate([*bench_candidates.values()], axis=-1))
    num_benched = SQUAD_SIZE - NUM_STARTERS - 1
    for element_type, type_points in excluded.items():
        thresholds[element_type] = np.minimum(
            thresholds[element_type],
            _kth_smallest_excluding(type_points, sorted_points, num_benched),
        )
    return np.concatenate([*thresholds.values()], axis=-1)


def _kth_smallest_excluding(
    excluded: np.ndarray, sorted_values: np.ndarray, count: int
) -> np.ndarray:
    """Return the ``count``-th smallest of ``sorted_values`` after removing ``excluded``."""
    return np.where(
        excluded <= sorted_values[..., count - 1, None],
        sorted_values[..., count, None],
        sorted_values[..., count - 1, None],
    )


def _could_be_best(
    candidates: _CandidateTransfers, estimates: np.ndarray, tolerance: float
) -> np.ndarray:
    """Flag candidates that may be within ``tolerance`` of their squad's best transfer or, when paired, its best pair.

    Pairing a candidate with its best affordable partner, ignoring conflicts, gives an upper bound on its pair score.
    The candidate with the highest bound yields a feasible pair, whose score the other bounds must reach.
    """
    sizes = np.bincount(candidates.squad)
    base_penalty = candidates.owed - candidates.charge
    starts = (np.cumsum(sizes) - sizes)[candidates.squad]
    penalty_applies = (
        base_penalty
        + 2 * candidates.charge[_argmax_by_squad(candidates.squad, candidates.charge)]
        >= 0
    )
    contributions = estimates - penalty_applies * (candidates.charge + base_penalty / 2)

    clip_min = candidates.outlay.min() - 1
    clip_max = candidates.outlay.max()
    offsets = candidates.squad * (clip_max - clip_min + 1)
    cost_order = np.argsort(offsets + candidates.outlay)
    affordable_ends = np.searchsorted(
        offsets + candidates.outlay[cost_order],
        offsets + candidates.left.clip(clip_min, clip_max),
        "right",
    )
    partner_scores = np.full((len(sizes), sizes.max() + 1), -np.inf)
    partner_scores[candidates.squad, np.arange(len(contributions)) - starts + 1] = (
        contributions[cost_order]
    )
    upper_bounds = (
        contributions
        + np.maximum.accumulate(partner_scores, axis=1)[
            candidates.squad, affordable_ends - starts
        ]
    )

    def is_near_best(bounds: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return bounds > scores[_argmax_by_squad(candidates.squad, scores)] - tolerance

    single_scores = _score_single_transfers(candidates, estimates)
    best_bound_idx = _argmax_by_squad(candidates.squad, upper_bounds)
    pair_scores = _score_transfer_pairs(
        candidates.at(best_bound_idx), candidates, estimates[best_bound_idx] + estimates
    )
    return is_near_best(single_scores, single_scores) | is_near_best(
        upper_bounds, pair_scores
    )


def _build_replacement_index(pool: PlayerPool, week: int) -> _ReplacementIndex:
    total_points = pool.forecast[:, week:].sum(axis=1)
    price_order = np.lexsort((-total_points, pool.prices))
    slot, price_rank = np.nonzero(SLOT_TYPES[:, None] == pool.types[price_order])
    points_rank = np.unique(total_points, return_inverse=True)[1][
        price_order[price_rank]
    ]
    return _ReplacementIndex(
        slot,
        price_order[price_rank],
        (slot * len(total_points) + points_rank + 1).astype(np.int32),
    )


def _generate_candidate_transfers(
    pool: PlayerPool,
    replacements: _ReplacementIndex,
    squads: np.ndarray,
    state: _ManagerState,
) -> _CandidateTransfers:
    """Return each slot's valid replacements, dropping any dominated by one that scores as much and costs no more."""
    rows = np.arange(len(squads))
    owned = np.ascontiguousarray(squads.T)
    # Axes: slot, team, squad.
    from_team = pool.teams[owned][:, None] == np.arange(pool.teams.max() + 1)[:, None]
    team_capacity = (
        MAX_PLAYERS_PER_TEAM - from_team.sum(axis=0, dtype=np.int8)
    ) + from_team
    can_replace = (team_capacity > 0) & (pool.types[owned] == SLOT_TYPES[:, None])[
        :, None
    ]
    is_unowned = np.ones((len(pool.types), len(squads)), bool)
    is_unowned[owned, rows] = False
    is_valid = (
        is_unowned[replacements.player]
        & can_replace[replacements.place, pool.teams[replacements.player]]
    )
    running_max = np.zeros((len(squads), len(replacements.place) + 1), np.int32)
    np.maximum.accumulate(
        np.ascontiguousarray(is_valid.T) * replacements.merit,
        axis=1,
        out=running_max[:, 1:],
    )
    squad, entry = np.divmod(
        np.flatnonzero(running_max[:, 1:] > running_max[:, :-1]),
        len(replacements.place),
    )

    slot = replacements.place[entry]
    player = replacements.player[entry]
    conflict_key = np.where(
        team_capacity[slot, pool.teams[player], squad] == 1, -pool.teams[player], player
    )
    selling_prices = state.prices[rows, owned]
    is_new = state.is_new[rows, owned]
    buy_idx = squad * len(pool.types) + player
    sell_idx = slot * len(squads) + squad
    net_cost = state.prices.take(buy_idx) - selling_prices.take(sell_idx)
    balance = (state.wealth - selling_prices.sum(axis=0))[squad] - net_cost
    # Replacing a player bought this week does not count as an extra transfer.
    added_penalty = state.bar[squad] * (
        state.is_new.take(buy_idx) - is_new.take(sell_idx)
    )
    total_penalty = (state.bar * (is_new.sum(axis=0) - state.free))[
        squad
    ] + added_penalty
    return _CandidateTransfers(
        squad,
        slot,
        player,
        conflict_key,
        net_cost,
        balance,
        added_penalty,
        total_penalty,
    )
