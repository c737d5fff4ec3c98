"""What players like him were paid: earlier player-seasons with similar statistics
and their share of the cap, to judge a fair salary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import normalize_name
from panelkit.operators.moments import known
from panelkit.operators.neighbours import nearest_rows
from panelkit.operators.positions import materialize
from panelkit.operators.quantiles import group_median
from panelkit.operators.shaping import filter_min_exposure
from panelkit.plans.dataset import HOLDOUT_SEASON, MIN_MINUTES, paid_player_seasons


def comparable_players(stats: DataFrame, salaries: DataFrame, caps: DataFrame, predictors: Sequence[str],
                       season: int = HOLDOUT_SEASON, k: int = 5) -> DataFrame:
    """For each player-season of ``season``, the ``k`` most similar earlier ones of
    other players, with their median share of the cap (null without pay).

    Distances are Euclidean over ``predictors``, each in units of its standard deviation
    over the earlier rows; one that is constant there is left out. Only rows above the
    dataset's minutes and with all predictors take part."""
    full = F.forall(F.array(*[known(c) for c in predictors]), lambda x: x.isNotNull())
    played = materialize(filter_min_exposure(stats, threshold=MIN_MINUTES).where(full).select(
        "name", "year", "minutes_played", F.col("age_y"), *predictors, normalize_name("name").alias("name_key"),
        F.monotonically_increasing_id().alias("id")))
    past, now = played.where(F.col("year") < season), played.where(F.col("year") == season)
    spread = past.agg(*[F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(c) for c in predictors]).first()
    used = [c for c in predictors if spread[c]]
    scaled = [df.select("id", "name_key", *[(F.col(c) / spread[c]).alias(c) for c in used]) for df in (past, now)]
    near = materialize(nearest_rows(*scaled, used, "id", "name_key", k))
    # Only the pay of comparable rows is looked up.
    chosen = past.join(near.select(F.col("row").alias("id")).distinct(), "id", "left_semi")
    paid = paid_player_seasons(chosen, salaries, caps).where("salary_prop is not null")
    shares = group_median(paid.select(F.col("id").alias("row"), "salary_prop"), ["row"], "salary_prop", "comparable_share")
    them = past.select(F.col("id").alias("row"), F.col("name").alias("comparable_name"), F.col("year").alias("comparable_year"))
    return near.join(now.select(F.col("id").alias("query"), "name"), "query").join(them, "row").join(shares, "row", "left").select(
        "name", "rank", "comparable_name", "comparable_year", "distance", "comparable_share")
