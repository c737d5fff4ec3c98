"""Comparable players against a search through all pairs."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from landed import data_dir, duck
from panelkit import jobs
from panelkit.operators import neighbours
from panelkit.plans.dataset import PAID_PLAYER_SEASONS_SQL, name_key_sql
from panelkit.plans.stats import SEASON_STATS_SQL


def test_comparable_players_match_all_pairs(spark):
    columns = jobs.REGRESSION_PREDICTORS
    con = duck("sf0.01")
    rows = con.execute(f"SELECT *, {name_key_sql('name')} AS key FROM ({SEASON_STATS_SQL}) WHERE minutes_played > 500").df().dropna(subset=columns)
    past, now = rows[rows.year < 2020], rows[rows.year == 2020]
    spread = past[columns].to_numpy().std(axis=0)
    distance = np.linalg.norm((now[columns].to_numpy()[:, None] - past[columns].to_numpy()[None]) / spread, axis=2)
    distance[now.key.to_numpy()[:, None] == past.key.to_numpy()[None]] = np.inf
    expected = dict(zip(now.name, np.sort(distance, axis=1)[:, :5]))
    found = jobs.comparable_players(spark, data_dir("sf0.01")).toPandas()
    assert len(found) == 5 * len(now) and not found.duplicated(["name", "comparable_name", "comparable_year"]).any()
    for r in found.itertuples():
        assert r.distance == pytest.approx(expected[r.name][r.rank - 1], rel=1e-9)
    paid = con.execute(f"SELECT name, year, median(salary_prop) AS share FROM ({PAID_PLAYER_SEASONS_SQL}) GROUP BY ALL").df()
    shares = {(n, y): s for n, y, s in paid.itertuples(index=False)}
    keys = dict(zip(rows.name, rows.key))
    known = [(r.comparable_share, shares.get((keys[r.comparable_name], r.comparable_year), np.nan)) for r in found.itertuples()]
    assert np.allclose(*map(np.array, zip(*known)), equal_nan=True) and sum(np.isfinite(s) for s, _ in known) > 1000


def test_blocks_give_the_nearest_rows_of_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 7)
    points = [(i, i % 4, float(i * i % 31)) for i in range(40)]
    table = spark.createDataFrame(points, "id long, family long, x double")
    found = neighbours.nearest_rows(table, table.where("id < 15"), ["x"], "id", "family", 3)
    for q in range(15):
        best = sorted(abs(x - points[q][2]) for _, f, x in points if f != q % 4)[:3]
        assert [r.distance for r in sorted(found.where(f"query = {q}").collect(), key=lambda r: r.rank)] == best
    few = neighbours.nearest_rows(table.where("id < 3"), table.where("id = 0"), ["x"], "id", "family", 5)
    assert sorted(r.row for r in few.collect()) == [1, 2]
    assert neighbours.nearest_rows(table.limit(0), table, ["x"], "id", "family", 5).count() == 0


def test_cells_give_the_nearest_rows_of_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 20)
    points = np.random.default_rng(3).normal(size=(600, 3)).round(1)
    points[:90] = points[0]
    table = spark.createDataFrame([(i, i % 200, *map(float, p)) for i, p in enumerate(points)], "id long, family long, x double, y double, z double")
    found = neighbours.nearest_rows(table, table.where("id % 6 = 0"), ["x", "y", "z"], "id", "family", 4).collect()
    got = {(r["query"], r["rank"]): r["row"] for r in found}
    assert len(found) == len(got) == 400
    for q in range(0, 600, 6):
        square = sum((points[q, i] - points[:, i]) ** 2 for i in range(3))
        order = [i for i in np.lexsort((np.arange(600), np.sqrt(square))) if i % 200 != q % 200]
        assert [got[q, r] for r in range(1, 5)] == order[:4]


def test_many_queries_take_no_more_memory_than_some():
    def peak(n: int) -> int:
        table = pa.table({"id": np.arange(20_000), "family": np.arange(20_000), "c0": np.arange(20_000.0)})
        tracemalloc.start()
        neighbours._nearest(1, 3)(table, table.slice(0, n))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(1280) < 1.5 * peak(128)
