"""The draft joins and the missing-value report, on landed tables made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from panelkit import jobs
from panelkit.operators.combine import union_by_name
from panelkit.operators.shaping import drop_columns, rename_columns, scale_columns, with_constant
from panelkit.sources.schemas import ADVANCED_STINTS, BASIC_COUNT_COLUMNS, BASIC_STINTS


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Two stints of one player, one of a player whose ages differ between the
    feeds, one of a player whom only the box scores have, and one without a minute."""
    folder = str(tmp_path_factory.mktemp("landed"))

    def write(name, schema, stints):
        rows = []
        for slug, team, age, minutes, measure in stints:
            known = {"slug": slug, "name": slug.title(), "year": 2015, "team": team, "positions": ["C"], "age": age,
                     "minutes_played": minutes, "loaded_at": dt.datetime(2015, 7, 1)}
            kind = {"double": float, "bigint": int}
            rows.append([known.get(f.name, kind.get(f.dataType.simpleString(), int)(measure) if measure is not None else None) for f in schema])
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    write("advanced_stints", ADVANCED_STINTS, [("al", "X", 25, 100, 2), ("al", "Y", 25, 300, 6), ("bo", "X", 30, 48, None), ("di", "X", 22, 0, 1)])
    write("basic_stints", BASIC_STINTS, [("al", "X", 12, 100, 10), ("al", "Y", 13, 300, 30), ("bo", "X", 31, 48, 7), ("cy", "X", 20, 0, 1),
                                           ("di", "X", 23, 0, 1)])
    return folder


def test_name_age_join_needs_equal_ages(spark, landed):
    """Ages are summed on one side, so 12 + 13 meets the mean age of 25."""
    (r,) = jobs.name_age_join(spark, landed).collect()
    assert (r.name, r.year, r.age, r.minutes_played_total, r.minutes_played) == ("Al", 2015, 25.0, 400, 400)
    assert r.player_efficiency_rating == (2 * 100 + 6 * 300) / 400 and r.points == 40 / 400 * 48


def test_feeds_side_by_side(spark, landed):
    rows = sorted(map(tuple, jobs.zip_feeds_by_position(spark, landed).collect()))
    assert rows == [
        (0, "Al", 2015, 5.0, "Al", 2015, 40 / 400 * 48), (1, "Bo", 2015, 0.0, "Bo", 2015, 7.0),
        (2, "Di", 2015, 0.0, "Cy", 2015, None), (3, None, None, None, "Di", 2015, None)]


def test_missing_values_are_counted_per_column(spark, landed):
    counts = {r[0]: r[1] for r in jobs.season_stats_null_counts(spark, landed).collect()}
    assert set(counts) == set(jobs.season_stats(spark, landed).columns)
    assert {c for c, n in counts.items() if n} == set(BASIC_COUNT_COLUMNS) and counts["points"] == 1


def test_columns_are_tagged_dropped_renamed_scaled_and_stacked(spark):
    a = spark.createDataFrame([(1, 2.0, 3.0)], "k int, x double, w double")
    assert scale_columns(a, ["x"], "w").first() == (1, 6.0, 3.0)
    assert with_constant(a, "year", 2015).first().year == 2015
    assert drop_columns(a, ["w"]).columns == ["k", "x"]
    with pytest.raises(ValueError, match="unknown"):
        drop_columns(a, ["z"])
    b = rename_columns(drop_columns(a, ["k"]), {"x": "y"})
    assert sorted(map(tuple, union_by_name([a, b, b]).collect()), key=repr) == [(1, 2.0, 3.0, None), (None, None, 3.0, 2.0), (None, None, 3.0, 2.0)]
