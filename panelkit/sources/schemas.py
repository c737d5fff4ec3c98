"""Declared schemas of the landed tables.

Sources are always read with these, never inferred, so that a file with a
missing or retyped column fails loudly instead of changing downstream types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()

STINT_KEY = ["slug", "year", "team"]
PLAYER_COLUMNS = [
    ("slug", _S), ("name", _S), ("year", _I), ("team", _S),
    ("positions", T.ArrayType(_S)), ("age", _L),
]

# Box-score counts of the basic feed, in delivered order.
BASIC_COUNT_COLUMNS = [
    "made_field_goals", "attempted_field_goals",
    "made_three_point_field_goals", "attempted_three_point_field_goals",
    "made_free_throws", "attempted_free_throws",
    "offensive_rebounds", "defensive_rebounds", "assists", "steals", "blocks",
    "turnovers", "personal_fouls", "points",
]

# Rate and value measures of the advanced feed, in delivered order.
ADVANCED_MEASURE_COLUMNS = [
    "player_efficiency_rating", "true_shooting_percentage", "three_point_attempt_rate",
    "free_throw_attempt_rate", "offensive_rebound_percentage", "defensive_rebound_percentage",
    "total_rebound_percentage", "assist_percentage", "steal_percentage", "block_percentage",
    "turnover_percentage", "usage_percentage", "offensive_win_shares", "defensive_win_shares",
    "win_shares", "win_shares_per_48_minutes", "offensive_box_plus_minus",
    "defensive_box_plus_minus", "box_plus_minus", "value_over_replacement_player",
]


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BASIC_STINTS = _struct(
    PLAYER_COLUMNS
    + [("games_played", _L), ("games_started", _L), ("minutes_played", _L)]
    + [(c, _L) for c in BASIC_COUNT_COLUMNS]
    + [("loaded_at", _TS)]
)

ADVANCED_STINTS = _struct(
    PLAYER_COLUMNS
    + [("games_played", _L), ("minutes_played", _L)]
    + [(c, _D) for c in ADVANCED_MEASURE_COLUMNS]
    + [("loaded_at", _TS)]
)

SALARY_PAGES = _struct([
    ("page_id", _L), ("year", _I), ("page_no", _I), ("url", _S),
    ("fetched_at", _TS), ("http_status", _I), ("html", _S),
])

CAP_HISTORY = _struct([("line_no", _L), ("Year", _S), ("Cap", _S), ("Cap_2015", _S)])

WEB_PAGES = _struct([("page_id", _L), ("url", _S), ("html", _S)])

SCHEMAS = {
    "basic_stints": BASIC_STINTS,
    "advanced_stints": ADVANCED_STINTS,
    "salary_pages": SALARY_PAGES,
    "cap_history": CAP_HISTORY,
    "pages": WEB_PAGES,
}
