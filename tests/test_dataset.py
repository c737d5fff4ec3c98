"""The dataset pipeline on a small invented season, checked value by value.

Players, teams, salaries and pages below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkit.operators.versions import current_stints
from panelkit.plans import dataset as ds
from panelkit.plans import salaries as sal
from panelkit.plans import stats as st
from panelkit.sources.schemas import ADVANCED_MEASURE_COLUMNS, ADVANCED_STINTS, BASIC_COUNT_COLUMNS, BASIC_STINTS

T0 = dt.datetime(2019, 7, 1)
T1 = dt.datetime(2019, 9, 1)

# name, team, age, games, minutes, PER, win shares, points
SEASON = [
    ("Aña O'Neil*", "AAA", 25, 20, 600, 10.0, 1.0, 200),
    ("Aña O'Neil*", "BBB", 25, 60, 1800, 20.0, 5.0, 1000),
    ("B.J. Smith-Lee", "CCC", 30, 70, 2000, 15.0, 4.0, 750),
    ("Cy Split", "AAA", 22, 15, 400, 12.0, 0.5, 100),
    ("Cy Split", "DDD", 22, 15, 400, None, 0.5, 100),
    ("Di Edge", "EEE", 28, 40, 500, 9.0, 0.25, 125),
    ("Ed Zero", "FFF", 21, 1, 0, None, 0.0, 0),
    ("Flo Unpaid", "GGG", 27, 50, 900, 11.0, 2.0, 450),
]


def stints(spark, extra_basic=(), extra_adv=()):
    adv, bas = [], []
    for i, (name, team, age, g, m, per, ws, pts) in enumerate(SEASON):
        slug = f"p{name[:2]}"
        a = {c: None for c in ADVANCED_STINTS.names}
        a.update(slug=slug, name=name, year=2019, team=team, positions=["G"], age=age, games_played=g,
                 minutes_played=m, player_efficiency_rating=per, win_shares=ws, loaded_at=T0)
        b = {c: None for c in BASIC_STINTS.names}
        b.update(slug=slug, name=name, year=2019, team=team, positions=["G"], age=age, games_played=g,
                 games_started=0, minutes_played=m, points=pts, loaded_at=T0)
        adv.append(a)
        bas.append(b)
    adv += list(extra_adv)
    bas += list(extra_basic)
    a = spark.createDataFrame([tuple(r[c] for c in ADVANCED_STINTS.names) for r in adv], ADVANCED_STINTS)
    b = spark.createDataFrame([tuple(r[c] for c in BASIC_STINTS.names) for r in bas], BASIC_STINTS)
    return a, b


def page(rows, k=1, n=1):
    head = "<tr class='colhead'><td>RK</td><td>NAME</td><td>TEAM</td><td>SALARY</td></tr>"
    body = "".join(f"<tr><td>{i}</td><td><a href='#'>{nm}</a>, PG</td><td>T</td><td>{amt}</td></tr>"
                   for i, (nm, amt) in enumerate(rows, 1))
    return (f"<html><script>var t = '<tr><td>RK</td></tr>';</script><table>{head}{body}{head}</table>"
            f"<div class='page-numbers'>{k} of {n}</div></html>")


def pages_df(spark, html_doc):
    return spark.createDataFrame(
        [(1, 2019, 1, "u/", T0, 200, html_doc)],
        "page_id bigint, year int, page_no int, url string, fetched_at timestamp, http_status int, html string",
    )


CAPS = [(2, "2017-18", "$99,093,000 ", "")]


@pytest.fixture()
def season(spark):
    a, b = stints(spark)
    listing = [("Ana ONeil", "$10,186,900"), ("BJ Smith-Lee", "$25,467,250 "), ("Cy Split", "$1,000,000"),
               ("Di Edge", "$1,000,000"), ("Ed Zero", "$1,000,000")]
    p = pages_df(spark, page(listing))
    caps = spark.createDataFrame(CAPS, "line_no bigint, Year string, Cap string, Cap_2015 string")
    return a, b, p, caps


def test_collapse_values(spark, season):
    a, b, _, _ = season
    adv = {r["name"]: r for r in st.collapse_advanced(current_stints(a)).collect()}
    bas = {r["name"]: r for r in st.collapse_basic(current_stints(b)).collect()}
    ana = adv["Aña O'Neil*"]
    assert ana.player_efficiency_rating == 17.5 and ana.win_shares == 4.0
    assert ana.minutes_played_total == 2400 and ana.proportion == 0.625 and ana.age == 25.0
    assert adv["Cy Split"].player_efficiency_rating == 6.0  # the null stint keeps its minutes
    assert adv["Ed Zero"].player_efficiency_rating == 0.0 and adv["Ed Zero"].proportion == 0.0
    assert bas["Aña O'Neil*"].points == 24.0 and bas["Aña O'Neil*"].minutes_played == 1200.0
    assert bas["Cy Split"].minutes_played == 400.0 and bas["Ed Zero"].points is None
    assert set(adv["Ed Zero"].asDict()) == {"name", "year", "age", "minutes_played_total", "proportion",
                                            *ADVANCED_MEASURE_COLUMNS}
    assert [c for c in bas["Ed Zero"].asDict()][2:16] == BASIC_COUNT_COLUMNS


def test_dataset_rows(spark, season):
    a, b, p, caps = season
    out = ds.salary_share_dataset(st.season_stats(a, b), sal.salary_table(p), sal.cap_table(spark, caps))
    got = {r["name"]: r for r in out.collect()}
    assert set(got) == {"ana_oneil", "bj_smith-lee"}
    assert got["ana_oneil"].salary_prop == pytest.approx(0.1) and got["ana_oneil"].cap == 101869000
    assert got["bj_smith-lee"].salary_prop == pytest.approx(0.25) and got["bj_smith-lee"].age == 30.0
    assert out.columns == ds.DATASET_COLUMNS
    by_total = ds.salary_share_dataset(st.season_stats(a, b), sal.salary_table(p), sal.cap_table(spark, caps),
                                       exposure="minutes_played_total")
    assert {r["name"] for r in by_total.collect()} == {"ana_oneil", "bj_smith-lee", "cy_split"}


def test_later_version_and_repeats(spark, season):
    a, b, p, caps = season
    fix = {c: None for c in BASIC_STINTS.names}
    fix.update(slug="pB.", name="B.J. Smith-Lee", year=2019, team="CCC", positions=["G"], age=30,
               games_played=70, games_started=0, minutes_played=400, points=150, loaded_at=T1)
    a2, b2 = stints(spark, extra_basic=[fix, fix])
    stats = {r["name"]: r for r in st.season_stats(a2, b2).collect()}
    assert stats["B.J. Smith-Lee"].minutes_played == 400.0
    out = ds.salary_share_dataset(st.season_stats(a2, b2), sal.salary_table(p), sal.cap_table(spark, caps))
    assert {r["name"] for r in out.collect()} == {"ana_oneil"}


def test_repeated_salary_key_multiplies(spark, season):
    a, b, _, caps = season
    p = pages_df(spark, page([("Ana ONeil", "$1"), ("Aña O'Neil", "$2"), ("Nobody", "$3")]))
    out = ds.salary_share_dataset(st.season_stats(a, b), sal.salary_table(p), sal.cap_table(spark, caps))
    assert sorted(r.salary for r in out.collect()) == [1, 2]


def test_cap_table_rules(spark):
    lines = [(2, "1998-99", "$1 ", ""), (3, "1999-00", "$2,000 ", "x"), (4, "2010-11", "$5", ""),
             (5, "2010-11", "$6", ""), (6, "2018-19", "$7", ""), (7, "junk", "$8", "")]
    caps = spark.createDataFrame(lines, "line_no bigint, Year string, Cap string, Cap_2015 string")
    got = {r.year: r.cap for r in sal.cap_table(spark, caps).collect()}
    assert got == {1999: 1, 2000: 2000, 2011: 6, 2019: 101869000, 2020: 109140000}
