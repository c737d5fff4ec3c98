"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from landed import data_dir, duck
from panelkit import jobs
from panelkit.plans import audits, dataset, history, links, pay, profiles_sql, salaries, stats, teams

CASES = {
    "season_stats": stats.SEASON_STATS_SQL,
    "season_stats_by_slug": stats.SEASON_STATS_BY_SLUG_SQL,
    "collapse_advanced_seasons": stats.COLLAPSE_ADVANCED_SEASONS_SQL,
    "collapse_basic_seasons": stats.COLLAPSE_BASIC_SEASONS_SQL,
    "collapse_basic_totals": stats.COLLAPSE_BASIC_TOTALS_SQL,
    "feed_join_losses": stats.FEED_JOIN_LOSSES_SQL,
    "traded_player_seasons": stats.TRADED_PLAYER_SEASONS_SQL,
    "stint_minute_shares": stats.STINT_MINUTE_SHARES_SQL,
    "salary_table_from_pages": salaries.SALARY_TABLE_SQL,
    "cap_table": salaries.CAP_TABLE_SQL,
    "failed_page_fetches": salaries.FAILED_PAGE_FETCHES_SQL,
    "page_counts": salaries.PAGE_COUNTS_SQL,
    "salary_page_manifest": salaries.SALARY_PAGE_MANIFEST_SQL,
    "current_salary_pages": salaries.CURRENT_SALARY_PAGES_SQL,
    "ragged_salary_rows": salaries.RAGGED_SALARY_ROWS_SQL,
    "unparsed_salary_amounts": salaries.UNPARSED_SALARY_AMOUNTS_SQL,
    "salary_share_dataset": dataset.SALARY_SHARE_DATASET_SQL,
    "salary_share_by_total_minutes": dataset.SALARY_SHARE_BY_TOTAL_MINUTES_SQL,
    "training_split": dataset.TRAINING_SPLIT_SQL,
    "joined_rows_per_season": audits.JOINED_ROWS_PER_SEASON_SQL,
    "cap_lookup_misses": audits.CAP_LOOKUP_MISSES_SQL,
    "unmatched_salary_rows": audits.UNMATCHED_SALARY_ROWS_SQL,
    "unpaid_player_seasons": audits.UNPAID_PLAYER_SEASONS_SQL,
    "duplicate_salary_keys": audits.DUPLICATE_SALARY_KEYS_SQL,
    "namesake_audit": audits.NAMESAKE_AUDIT_SQL,
    "combined_totals_mismatch": audits.COMBINED_TOTALS_MISMATCH_SQL,
    "stint_version_changes": audits.STINT_VERSION_CHANGES_SQL,
    "validate_basic_stints": audits.VALIDATE_BASIC_STINTS_SQL,
    "name_keys": audits.NAME_KEYS_SQL,
    "upsert_basic_stints": audits.CURRENT_BASIC_STINTS_SQL,
    "stream_basic_stints_upsert": audits.CURRENT_BASIC_STINTS_SQL,
    "upsert_advanced_stints": audits.CURRENT_BASIC_STINTS_SQL.replace("basic_stints", "advanced_stints"),
    "stream_salary_pages_extract": salaries.SALARY_TABLE_SQL,
    "stream_salary_share_refresh": dataset.SALARY_SHARE_DATASET_SQL,
    "flagship_csv_round_trip": dataset.SALARY_SHARE_DATASET_SQL,
    "rebuild_flagship_season": f"SELECT * FROM ({dataset.SALARY_SHARE_DATASET_SQL}) WHERE year = {jobs.REBUILD_SEASON}",
    "read_season_range": profiles_sql.READ_SEASON_RANGE_SQL,
    "season_coverage_report": profiles_sql.SEASON_COVERAGE_REPORT_SQL,
    "median_share_by_season": profiles_sql.MEDIAN_SHARE_BY_SEASON_SQL,
    "share_histogram": profiles_sql.SHARE_HISTOGRAM_SQL,
    "share_histogram_by_season": profiles_sql.SHARE_HISTOGRAM_BY_SEASON_SQL,
    "vorp_histogram": profiles_sql.VORP_HISTOGRAM_SQL,
    "win_shares_histogram": profiles_sql.WIN_SHARES_HISTOGRAM_SQL,
    "feature_quartile_counts": profiles_sql.FEATURE_QUARTILE_COUNTS_SQL,
    "response_by_quartile": profiles_sql.RESPONSE_BY_QUARTILE_SQL,
    "correlation_matrix": profiles_sql.CORRELATION_MATRIX_SQL,
    "correlation_lower_triangle": profiles_sql.CORRELATION_LOWER_TRIANGLE_SQL,
    "scatter_associations": profiles_sql.SCATTER_ASSOCIATIONS_SQL,
    "per_share_scatter_grid": profiles_sql.PER_SHARE_SCATTER_GRID_SQL,
    "vorp_share_scatter_grid": profiles_sql.VORP_SHARE_SCATTER_GRID_SQL,
    "win_shares_share_scatter_grid": profiles_sql.WIN_SHARES_SHARE_SCATTER_GRID_SQL,
    "win_shares_vorp_scatter_grid": profiles_sql.WIN_SHARES_VORP_SCATTER_GRID_SQL,
    "flagship_preview": profiles_sql.FLAGSHIP_PREVIEW_SQL,
    "star_pay_by_season": pay.STAR_PAY_BY_SEASON_SQL,
    "traded_player_share_gap": pay.TRADED_PLAYER_SHARE_GAP_SQL,
    "correct_salary_names": pay.CORRECT_SALARY_NAMES_SQL,
    "publish_flagship": f"SELECT * FROM ({dataset.SALARY_SHARE_DATASET_SQL}) WHERE year = {dataset.HOLDOUT_SEASON}",
    "team_share_by_season": teams.TEAM_SHARE_BY_SEASON_SQL,
    "flagship_late_data_effect": history.LATE_DATA_EFFECT_SQL,
    "link_salaries_to_players": links.LINK_SALARIES_SQL,
}


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, tuple):
        return list(v)
    return v


def _key(row):
    return tuple((0, round(v, 6)) if isinstance(v, float) and not math.isnan(v) else (1, repr(v)) for v in row)


def assert_same_rows(got, want):
    got = sorted((tuple(_plain(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_plain(v) for v in r) for r in want), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (g, w)
            else:
                assert a == b, (g, w)


@pytest.fixture(scope="module")
def oracle_sf001():
    return duck("sf0.01")


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, oracle_sf001, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    got = [tuple(r) for r in df.collect()]
    cur = oracle_sf001.execute(CASES[name])
    assert [d[0] for d in cur.description] == df.columns
    assert_same_rows(got, cur.fetchall())


@pytest.fixture(scope="module")
def oracle_odd(spark):
    """DuckDB over the odd tables. Jobs that keep stored tables (upserts)
    merge into what earlier runs stored, so these comparisons get a fresh
    checkpoint folder of their own."""
    if not os.path.isdir(data_dir("odd")):
        pytest.skip("no odd tables beside the scales")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelkit-test-odd-ckpt-"))
    yield duck("odd")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelkit-test-ckpt-"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_tables(spark, oracle_odd, name):
    """The same comparison over a small copy of the tables with nulls,
    repeated rows and repeated keys."""
    df = getattr(jobs, name)(spark, data_dir("odd"))
    cur = oracle_odd.execute(CASES[name])
    assert [d[0] for d in cur.description] == df.columns
    assert_same_rows([tuple(r) for r in df.collect()], cur.fetchall())
