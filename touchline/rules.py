"""Constants for the league and fantasy game rules."""

# League points for a match.
WIN_POINTS = 3
DRAW_POINTS = 1

# Values of a player's element_type.
GOALKEEPER = 1
DEFENDER = 2
MIDFIELDER = 3
FORWARD = 4

# Players per position in a squad, and the minimum and maximum in a starting eleven.
SQUAD_POSITION_QUOTAS = {GOALKEEPER: 2, DEFENDER: 5, MIDFIELDER: 5, FORWARD: 3}
MIN_STARTERS = {GOALKEEPER: 1, DEFENDER: 3, MIDFIELDER: 2, FORWARD: 1}
MAX_STARTERS = {GOALKEEPER: 1, DEFENDER: 5, MIDFIELDER: 5, FORWARD: 3}

SQUAD_SIZE = 15
NUM_STARTERS = 11
MAX_PLAYERS_PER_TEAM = 3

# Maximum cost of a new squad, in tenths like all prices.
BUDGET = 1000

# Managers gain one free transfer per gameweek, up to this limit; each extra transfer costs points.
MAX_FREE_TRANSFERS = 2
TRANSFER_COST = 4
