"""The dataset then and now, and medians over runs of seasons from summaries."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from landed import data_dir
from panelkit import jobs
from panelkit.operators.versions import versions_as_of
from panelkit.plans import history, summaries
from panelkit.plans.storage import path_exists, work_path

EARLY, LATE = dt.datetime(2019, 1, 1), dt.datetime(2021, 1, 1)


def test_every_state_has_its_own_version(spark):
    rows = spark.createDataFrame([("a", 1, "old"), ("a", 5, "new"), ("a", 5, "new"), ("b", 7, "late"), ("c", 1, "only")],
                                 "key string, at int, what string")
    found = versions_as_of(rows, ["key"], [F.col("at").desc()], {"then": F.col("at") < 5, "now": F.lit(True)})
    assert {(r.state, r.key, r.what) for r in found.collect()} == {
        ("then", "a", "old"), ("now", "a", "new"), ("now", "b", "late"), ("then", "c", "only"), ("now", "c", "only")}


@pytest.fixture()
def season(spark):
    """All input of one paid player in each of two seasons; 2016 gets a later
    stint version with fewer minutes and a later page with other pay."""
    def page(cents):
        return ("<table><tr><td>RK</td><td>NAME</td><td>TEAM</td><td>SALARY</td></tr>"
                f"<tr><td>1</td><td>Al Bo, PG</td><td>X</td><td>${cents}</td></tr></table>")

    def stints(read, *versions):
        schema = read(spark, data_dir("sf0.001")).schema
        rows = [{f.name: 1 for f in schema} | {"slug": "al", "name": "Al Bo", "team": "X", "positions": ["PG"]} | v for v in versions]
        whole = [[float(r[f.name]) if f.dataType.simpleString() == "double" else r[f.name] for f in schema] for r in rows]
        return spark.createDataFrame(whole, schema)

    def make(late_minutes=None, late_page=None):
        versions = [{"year": y, "minutes_played": 900, "loaded_at": EARLY} for y in (2015, 2016)]
        if late_minutes is not None:
            versions.append({"year": 2016, "minutes_played": late_minutes, "loaded_at": LATE})
        pages = [(1, 2015, 1, "u", EARLY, 200, page(10)), (2, 2016, 1, "u", EARLY, 200, page(20))]
        if late_page is not None:
            pages.append((3, 2016, 1, "u", LATE, 200, page(late_page)))
        fetches = spark.createDataFrame(pages, jobs._pages(spark, data_dir("sf0.001")).schema)
        caps = spark.createDataFrame([(2015, 100), (2016, 100)], "year int, cap long")
        found = history.late_data_effect(stints(jobs._adv, *versions), stints(jobs._bas, *versions), fetches, caps)
        return {r.year: tuple(r)[1:] for r in found.collect()}

    return make


def test_a_late_page_changes_its_season_only(season):
    assert season(late_page=50) == {2015: (1, 1, 0.1, 0.1), 2016: (1, 1, 0.2, 0.5)}


def test_a_late_stint_can_take_a_player_out(season):
    assert season(late_minutes=100) == {2015: (1, 1, 0.1, 0.1), 2016: (1, 0, 0.2, None)}


def test_only_changed_seasons_are_summarised_again(spark, scratch):
    r = np.random.default_rng(6)
    values = {y: r.exponential(size=n) for y, n in ((2011, 30_000), (2012, 3), (2013, 20_000))}
    asked = []

    def rows(seasons):
        asked.append(seasons)
        return spark.createDataFrame([(y, float(v)) for y in seasons for v in values[y]] or [(0, None)], "year int, value double")

    def refresh():
        stamps = spark.createDataFrame([(y, f"{len(v)}/{v.sum()}") for y, v in values.items()], "year int, stamp string")
        summaries.refresh_summaries(f"{scratch}/s", stamps, rows)
        stored = spark.read.parquet(f"{scratch}/s")
        assert max(len(r.sketch or b"") for r in stored.collect()) < 100_000
        found = {(r.first_year, r.last_year): r for r in summaries.range_medians(stored, "value").collect()}
        years = [y for y, v in values.items() if len(v)]
        assert set(found) == {(a, b) for a in years for b in years if a <= b}
        for (a, b), row in found.items():
            x = np.sort(np.concatenate([v for y, v in values.items() if a <= y <= b]))
            middle, n = (len(x) - 1) / 2, len(x)
            assert row.n == n
            assert x[max(0, math.floor(middle - n / 100))] <= row.approx_median_value <= x[min(n - 1, math.ceil(middle + n / 100))]

    refresh()
    refresh()
    values[2012] = r.exponential(size=10_000)
    refresh()
    values[2013] = np.zeros(0)
    refresh()
    assert asked == [[2011, 2012, 2013], [2012], [2013]]


def test_summaries_of_the_dataset_are_kept(spark):
    tables = data_dir("sf0.001")
    first = jobs.season_range_medians(spark, tables).collect()
    assert path_exists(spark, work_path(spark, "salary_share_summaries", tables))
    assert sorted(jobs.season_range_medians(spark, tables).collect()) == sorted(first) and len(first) == 45
