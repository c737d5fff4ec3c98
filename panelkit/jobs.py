"""Runnable jobs: each takes a session and the folder holding the landed tables
and returns a DataFrame over the whole tables. They compose the plans with the
default parameters; callers needing others use the plan functions directly.
Jobs that store tables write them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import profiling as prof
from panelkit.operators.combine import join_on_name_age, zip_by_position
from panelkit.operators.positions import materialize
from panelkit.operators.quantiles import approx_quantiles, exact_quantiles
from panelkit.operators.regression import least_squares, predict
from panelkit.operators.shaping import preview
from panelkit.operators.versions import current_stints
from panelkit.plans import audits as au
from panelkit.plans import dataset as ds
from panelkit.plans import comparables, history, links, model, pay, summaries
from panelkit.plans import salaries as sal
from panelkit.plans import stats as st
from panelkit.plans import storage as sto
from panelkit.plans import teams as tm
from panelkit.sources.markup import table_cells
from panelkit.sources.schemas import BASIC_STINTS, STINT_KEY
from panelkit.sources.tables import read_seasons, read_table, table_path
from panelkit.streaming import refresh as rf
from panelkit.functions.text import html_text

# Features whose quartile bins the analysis studies, and the response.
QUARTILE_FEATURES = ["player_efficiency_rating", "points", "assists", "turnover_percentage", "personal_fouls"]
RESPONSE = "salary_prop"
# Scatter relations the analysis studies, as (x, y).
SCATTER_PAIRS = [
    ("value_over_replacement_player", "salary_prop"),
    ("win_shares", "salary_prop"),
    ("win_shares", "value_over_replacement_player"),
    ("player_efficiency_rating", "salary_prop"),
]
# Predictors of the salary regression.
REGRESSION_PREDICTORS = [
    "value_over_replacement_player", "win_shares", "player_efficiency_rating",
    "points", "assists", "turnover_percentage", "personal_fouls",
]
# Rating viewport of the efficiency scatter plot.
PER_VIEWPORT = (0.0, 30.0)
REBUILD_SEASON = 2019
DRAFT_LAST_SEASON = 2019


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _adv(spark, d):
    return _t(spark, d, "advanced_stints")


def _bas(spark, d):
    return _t(spark, d, "basic_stints")


def _pages(spark, d):
    return _t(spark, d, "salary_pages")


# --- statistics -----------------------------------------------------------

def collapse_advanced_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.collapse_advanced(current_stints(_adv(spark, tables_dir)))


def collapse_basic_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.collapse_basic(current_stints(_bas(spark, tables_dir)))


def collapse_basic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.collapse_basic(current_stints(_bas(spark, tables_dir)), carry="sum")


def season_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.season_stats(_adv(spark, tables_dir), _bas(spark, tables_dir))


def season_stats_by_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.season_stats(_adv(spark, tables_dir), _bas(spark, tables_dir), key="slug")


def feed_join_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.feed_join_losses(_adv(spark, tables_dir), _bas(spark, tables_dir))


def stint_minute_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.stint_minute_shares(_adv(spark, tables_dir))


def traded_player_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.traded_player_seasons(_bas(spark, tables_dir))


def name_age_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The draft join on (name, year, age) of the advanced collapse and the
    summed box-score collapse, seasons 2011 to 2019."""
    rng = F.col("year").between(st.FIRST_SEASON, DRAFT_LAST_SEASON)
    adv = st.collapse_advanced(current_stints(_adv(spark, tables_dir).where(rng)))
    tot = st.collapse_basic(current_stints(_bas(spark, tables_dir).where(rng)), carry="sum")
    return join_on_name_age(adv, tot)


def zip_feeds_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The draft side-by-side of both collapsed feeds by row position."""
    rng = F.col("year").between(st.FIRST_SEASON, DRAFT_LAST_SEASON)
    adv = st.collapse_advanced(current_stints(_adv(spark, tables_dir).where(rng))).select(
        F.col("name").alias("adv_name"), F.col("year").alias("adv_year"), "player_efficiency_rating")
    bas = st.collapse_basic(current_stints(_bas(spark, tables_dir).where(rng))).select(
        F.col("name").alias("basic_name"), F.col("year").alias("basic_year"), "points")
    z = zip_by_position(adv, bas, ["adv_year", "adv_name"], ["basic_year", "basic_name"])
    return z.select("pos", "adv_name", "adv_year", "player_efficiency_rating", "basic_name", "basic_year", "points")


# --- salaries, pages and caps ------------------------------------------------

def salary_table_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sal.salary_table(_pages(spark, tables_dir))


def cap_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sal.cap_table(spark, _t(spark, tables_dir, "cap_history"))


def salary_page_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sal.page_manifest(_pages(spark, tables_dir))


def page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sal.fetch_page_counts(_pages(spark, tables_dir))


def failed_page_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sal.failed_fetches(_pages(spark, tables_dir))


def html_table_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_cells(_pages(spark, tables_dir), ["page_id"])


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "pages").select("page_id", html_text("html").alias("text"))


def unparsed_salary_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.unparsed_salary_amounts(salary_table_from_pages(spark, tables_dir))


def ragged_salary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.ragged_salary_rows(sal.salary_rows(_pages(spark, tables_dir)))


def duplicate_salary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.duplicate_salary_keys(salary_table_from_pages(spark, tables_dir))


def apply_name_fix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The salary table with the names under which the feeds know its players."""
    fixes = correct_salary_names(spark, tables_dir).where("corrected").withColumnRenamed("name_key", "fixed_name")
    return pay.apply_name_fix(salary_table_from_pages(spark, tables_dir), fixes)


def correct_salary_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The salary listing with the name key that finds each player's statistics."""
    feeds = [feed(spark, tables_dir).select("name", "year") for feed in (_adv, _bas)]
    return pay.correct_salary_names(salary_table_from_pages(spark, tables_dir), feeds[0].union(feeds[1]))


def star_pay_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether teams give their stars a growing part of the payroll."""
    return pay.star_pay_by_season(salary_table_from_pages(spark, tables_dir))


def traded_player_share_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the pay of traded players compares with that of the others."""
    return pay.traded_player_share_gap(season_stats(spark, tables_dir), _bas(spark, tables_dir),
                                       salary_table_from_pages(spark, tables_dir), cap_table(spark, tables_dir))


def link_salaries_to_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player whom each line of the salary listing belongs to."""
    return links.link_salaries(salary_table_from_pages(spark, tables_dir), current_stints(_bas(spark, tables_dir)))


def name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.name_keys(_bas(spark, tables_dir), _adv(spark, tables_dir), salary_table_from_pages(spark, tables_dir))


def namesake_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.namesake_audit(_bas(spark, tables_dir))


def combined_totals_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.combined_totals_mismatch(_bas(spark, tables_dir))


def stint_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.stint_version_changes(_bas(spark, tables_dir))


def read_season_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_seasons(spark, tables_dir, "basic_stints", st.FIRST_SEASON, st.LAST_SEASON)


# --- the flagship dataset ---------------------------------------------------

def paid_player_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.paid_player_seasons(
        season_stats(spark, tables_dir), salary_table_from_pages(spark, tables_dir), cap_table(spark, tables_dir)
    )


def salary_share_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.salary_share_dataset(
        season_stats(spark, tables_dir), salary_table_from_pages(spark, tables_dir), cap_table(spark, tables_dir)
    )


def salary_share_by_total_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.salary_share_dataset(
        season_stats(spark, tables_dir), salary_table_from_pages(spark, tables_dir), cap_table(spark, tables_dir),
        exposure="minutes_played_total",
    )


def training_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.training_split(salary_share_dataset(spark, tables_dir))[0]


def holdout_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.training_split(salary_share_dataset(spark, tables_dir))[1]


def _training(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The columns of the training seasons that a profile needs, stored once for
    profiles that scan them several times (bounds, means or edges first, then
    the rows)."""
    return materialize(training_split(spark, tables_dir).select(*dict.fromkeys(columns)))


def flagship_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(salary_share_dataset(spark, tables_dir), ["year", "name", "team", "salary"], 5)


def _seasons_of(spark: SparkSession, tables_dir: str, seasons: list[int]) -> DataFrame:
    """The dataset's rows of some seasons; no other season is read."""
    adv, bas, pages = (t(spark, tables_dir).where(F.col("year").isin(seasons)) for t in (_adv, _bas, _pages))
    return ds.salary_share_dataset(st.season_stats(adv, bas), sal.salary_table(pages), cap_table(spark, tables_dir))


def flagship_late_data_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How data that arrived after the snapshot changed each season."""
    return history.late_data_effect(_adv(spark, tables_dir), _bas(spark, tables_dir), _pages(spark, tables_dir),
                                    cap_table(spark, tables_dir))


def season_range_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The median share of the cap over every run of training seasons. Only seasons
    that have changed since the last call are read."""
    path = sto.work_path(spark, "salary_share_summaries", tables_dir)
    stint, page = [*STINT_KEY, "loaded_at"], ["page_id", "http_status", "fetched_at"]
    deliveries = [(_adv(spark, tables_dir), stint), (_bas(spark, tables_dir), stint), (_pages(spark, tables_dir), page)]
    summaries.refresh_summaries(
        path, summaries.season_stamps(deliveries, cap_table(spark, tables_dir)),
        lambda seasons: ds.training_split(_seasons_of(spark, tables_dir, seasons))[0].select("year", F.col(RESPONSE).alias("value")))
    return summaries.range_medians(spark.read.parquet(path), RESPONSE)


# --- audits of the joins ------------------------------------------------------

def joined_rows_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.joined_rows_per_season(paid_player_seasons(spark, tables_dir))


def cap_lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.cap_lookup_misses(paid_player_seasons(spark, tables_dir))


def season_stats_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.season_stats_null_counts(season_stats(spark, tables_dir))


def unmatched_salary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.unmatched_salary_rows(salary_table_from_pages(spark, tables_dir), season_stats(spark, tables_dir))


def unpaid_player_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.unpaid_player_seasons(season_stats(spark, tables_dir), salary_table_from_pages(spark, tables_dir))


def season_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per season at each stage, 0 where a stage has none."""
    adv, bas, pages = _adv(spark, tables_dir), _bas(spark, tables_dir), _pages(spark, tables_dir)

    def per_year(df, name):
        return df.groupBy("year").agg(F.count(F.lit(1)).alias(name))

    years = bas.select("year").union(adv.select("year")).union(pages.select("year")).distinct()
    stages = [
        per_year(current_stints(bas, require_name=False), "stints_basic"),
        per_year(current_stints(adv, require_name=False), "stints_advanced"),
        per_year(season_stats(spark, tables_dir), "player_seasons"),
        per_year(salary_table_from_pages(spark, tables_dir), "salary_rows"),
        per_year(salary_share_dataset(spark, tables_dir), "flagship_rows"),
    ]
    out = years
    for s in stages:
        out = out.join(s, "year", "left")
    names = ["stints_basic", "stints_advanced", "player_seasons", "salary_rows", "flagship_rows"]
    return out.select("year", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


# --- profiles of the training split ---------------------------------------------

def median_share_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = _training(spark, tables_dir, "year", RESPONSE)
    med = exact_quantiles(train, ["year"], RESPONSE, [0.5], out_col="median_salary_prop")
    years = train.select("year").distinct()
    return years.join(med.select("year", "median_salary_prop"), "year", "left")


def approx_median_share_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = training_split(spark, tables_dir)
    q = approx_quantiles(train, ["year"], RESPONSE, [0.5], out_col="approx_median_salary_prop")
    return q.select("year", "approx_median_salary_prop")


def share_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.histogram(_training(spark, tables_dir, RESPONSE), RESPONSE, 30)


def share_histogram_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.histogram(_training(spark, tables_dir, "year", RESPONSE), RESPONSE, 10, groups=["year"])


def vorp_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.histogram(_training(spark, tables_dir, "value_over_replacement_player"),
                          "value_over_replacement_player", 30)


def win_shares_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.histogram(_training(spark, tables_dir, "win_shares"), "win_shares", 30)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = prof.corr_matrix(_training(spark, tables_dir, *ds.NUMERIC_COLUMNS), ds.NUMERIC_COLUMNS)
    return m.drop("index_a", "index_b")


def correlation_lower_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = prof.corr_matrix(_training(spark, tables_dir, *ds.NUMERIC_COLUMNS), ds.NUMERIC_COLUMNS)
    return m.where(F.col("index_a") > F.col("index_b")).drop("index_a", "index_b")


def feature_quartile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.quartile_counts(_training(spark, tables_dir, *QUARTILE_FEATURES), QUARTILE_FEATURES)


def response_by_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.response_by_quartile(_training(spark, tables_dir, *QUARTILE_FEATURES, RESPONSE),
                                     QUARTILE_FEATURES, RESPONSE)


def approx_quartile_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = prof.quartile_edges(_training(spark, tables_dir, *QUARTILE_FEATURES), QUARTILE_FEATURES, approx_accuracy=10000)
    pairs = F.array(*[F.struct(F.lit(p).alias("q"), F.col(f"e{i}").alias("edge"))
                      for i, p in enumerate(prof.QUARTILE_PROBS)])
    return e.select("feature", F.explode(pairs).alias("_e")).select("feature", "_e.q", "_e.edge")


def approx_response_by_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.response_by_quartile(_training(spark, tables_dir, *QUARTILE_FEATURES, RESPONSE),
                                     QUARTILE_FEATURES, RESPONSE,
                                     approx_accuracy=10000)


def per_share_scatter_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.scatter_grid(_training(spark, tables_dir, "year", "player_efficiency_rating", RESPONSE),
                             "year", "player_efficiency_rating", RESPONSE,
                             20, x_range=PER_VIEWPORT)


def vorp_share_scatter_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.scatter_grid(_training(spark, tables_dir, "year", "value_over_replacement_player", RESPONSE),
                             "year", "value_over_replacement_player", RESPONSE, 20)


def win_shares_share_scatter_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.scatter_grid(_training(spark, tables_dir, "year", "win_shares", RESPONSE),
                             "year", "win_shares", RESPONSE, 20)


def win_shares_vorp_scatter_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.scatter_grid(_training(spark, tables_dir, "year", "win_shares", "value_over_replacement_player"),
                             "year", "win_shares",
                             "value_over_replacement_player", 20)


def scatter_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.associations(training_split(spark, tables_dir), "year", SCATTER_PAIRS)


def salary_share_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return least_squares(_training(spark, tables_dir, RESPONSE, *REGRESSION_PREDICTORS), RESPONSE, REGRESSION_PREDICTORS)


def salary_share_holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = materialize(salary_share_dataset(spark, tables_dir).select(
        *dict.fromkeys(["name", "year", "team", RESPONSE, *REGRESSION_PREDICTORS])))
    train, hold = ds.training_split(stored)
    coef = least_squares(train, RESPONSE, REGRESSION_PREDICTORS)
    complete = None
    for c in REGRESSION_PREDICTORS:
        t = F.col(c).isNotNull() & ~F.isnan(c)
        complete = t if complete is None else complete & t
    pred = predict(hold.where(complete), coef, REGRESSION_PREDICTORS)
    return pred.select("name", "year", "team", RESPONSE, "predicted",
                       (F.col(RESPONSE) - F.col("predicted")).alias("residual"))


def predictor_drop_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the regression predicts left-out seasons better without one of its
    predictors."""
    return model.predictor_drop_effect(_training(spark, tables_dir, "year", RESPONSE, *REGRESSION_PREDICTORS),
                                       RESPONSE, REGRESSION_PREDICTORS)


def salary_share_from_all_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted shares of the cap for every player of the held-out season, from
    all statistics."""
    return model.share_from_all_statistics(*ds.training_split(materialize(salary_share_dataset(spark, tables_dir))), RESPONSE)


def next_season_share_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast shares of the cap for the season after the last training season."""
    train = _training(spark, tables_dir, "name", "year", "team", RESPONSE, *REGRESSION_PREDICTORS)
    return model.next_season_forecast(train, RESPONSE, REGRESSION_PREDICTORS, ds.HOLDOUT_SEASON - 1)


def comparable_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier player-seasons most like each one of the held-out season."""
    return comparables.comparable_players(season_stats(spark, tables_dir), salary_table_from_pages(spark, tables_dir),
                                          cap_table(spark, tables_dir), REGRESSION_PREDICTORS)


def holdout_rmse(predictions: DataFrame) -> DataFrame:
    """Root-mean-square and mean absolute residual over the non-null
    residuals, with their count: one row, from one partial aggregate."""
    r = F.col("residual")
    return predictions.agg(
        F.sqrt(F.avg(r * r)).alias("rmse"),
        F.avg(F.abs(r)).alias("mae"),
        F.count(r).alias("n"),
    )


def salary_share_holdout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the regression fitted on the training seasons predicts the
    held-out season: root-mean-square and mean absolute error of the share of
    the cap."""
    return holdout_rmse(salary_share_holdout_predictions(spark, tables_dir))


def team_share_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and season of the flagship dataset: players, payroll, payroll
    as a share of the cap and the median player share."""
    return tm.team_share_by_season(salary_share_dataset(spark, tables_dir))


# --- stored tables ---------------------------------------------------------------

def upsert_basic_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sto.upsert_latest(spark, _bas(spark, tables_dir), sto.work_path(spark, "basic_stints_current", tables_dir),
                             STINT_KEY, [F.col("loaded_at").desc()])


def upsert_advanced_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sto.upsert_latest(spark, _adv(spark, tables_dir), sto.work_path(spark, "advanced_stints_current", tables_dir),
                             STINT_KEY, [F.col("loaded_at").desc()])


def current_salary_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    good = _pages(spark, tables_dir).where(F.col("http_status") == sal.GOOD_STATUS)
    good = good.select("year", "page_no", "page_id", "url", "fetched_at", "html")
    return sto.upsert_latest(spark, good, sto.work_path(spark, "salary_pages_current", tables_dir), sal.PAGE_KEY,
                             sal.latest_fetch(), document="html", row_id="page_id")


def validate_basic_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the delivery's good rows and, apart from them, its broken ones with
    the rule that each breaks; returns which rows break which rule."""
    passed, broken = au.validate_stints(_bas(spark, tables_dir))
    sto.store_dataset(passed, sto.work_path(spark, "basic_stints_valid", tables_dir))
    stored = sto.quarantine(spark, broken, sto.work_path(spark, "basic_stints_broken", tables_dir))
    return stored.select("slug", "year", "team", "loaded_at", "rule").distinct()


def publish_flagship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the dataset as headed CSV and its held-out season as a table of its
    own, for sessions that analyse and score them later; returns the latter."""
    df = materialize(salary_share_dataset(spark, tables_dir))
    sto.write_csv(df, sto.work_path(spark, "published/salary_share_dataset_csv", tables_dir))
    path = sto.work_path(spark, "published/salary_share_holdout", tables_dir)
    ds.training_split(df)[1].write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def flagship_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = salary_share_dataset(spark, tables_dir)
    path = sto.work_path(spark, "salary_share_dataset_csv", tables_dir)
    sto.write_csv(df, path)
    return sto.read_csv(spark, path, df.schema)


def rebuild_flagship_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute one season of the stored dataset and replace only that season.
    The stored copy is made first if none exists."""
    path = sto.work_path(spark, "salary_share_dataset", tables_dir)
    if not sto.path_exists(spark, path):
        sto.store_dataset(salary_share_dataset(spark, tables_dir), path)
    sto.replace_season(_seasons_of(spark, tables_dir, [REBUILD_SEASON]), path, REBUILD_SEASON)
    stored = spark.read.parquet(path).select(*ds.DATASET_COLUMNS)
    return stored.where(F.col("year") == REBUILD_SEASON)


# --- streams ---------------------------------------------------------------------

def _stored_or_empty(spark: SparkSession, path: str, columns: list[str], like: DataFrame) -> DataFrame:
    if sto.path_exists(spark, path):
        return spark.read.parquet(path).select(*columns)
    return spark.createDataFrame([], like.schema).select(*columns)


def stream_basic_stints_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stint upsert stream over everything landed so far, then return
    the current-version table it maintains."""
    root = sto.work_path(spark, "streams/basic_stints_upsert", tables_dir)
    q = rf.upsert_stream(spark, table_path(tables_dir, "basic_stints"), BASIC_STINTS,
                         f"{root}/table", f"{root}/_checkpoint")
    q.awaitTermination()
    return _stored_or_empty(spark, f"{root}/table", BASIC_STINTS.names, _bas(spark, tables_dir).limit(0))


def stream_salary_pages_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the page-extraction stream over every landed fetch, then return the
    salary rows it maintains."""
    root = sto.work_path(spark, "streams/salary_pages_extract", tables_dir)
    q = rf.pages_extract_stream(spark, table_path(tables_dir, "salary_pages"), f"{root}/pages",
                                f"{root}/rows", f"{root}/_checkpoint")
    q.awaitTermination()
    like = salary_table_from_pages(spark, tables_dir).limit(0)
    return _stored_or_empty(spark, f"{root}/rows", like.columns, like)


def stream_salary_share_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three refresh streams over everything landed so far, then return
    the dataset they maintain."""
    root = sto.work_path(spark, "streams/salary_share_refresh", tables_dir)
    sources = {n: table_path(tables_dir, n) for n in ("advanced_stints", "basic_stints", "salary_pages")}
    queries = rf.dataset_refresh_streams(spark, sources, _t(spark, tables_dir, "cap_history"), root)
    for q in queries:
        q.awaitTermination()
    like = salary_share_dataset(spark, tables_dir).limit(0)
    return _stored_or_empty(spark, f"{root}/dataset", ds.DATASET_COLUMNS, like)
