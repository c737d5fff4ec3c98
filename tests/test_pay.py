"""Name corrections, star pay and stored outputs on small made-up rows."""

from __future__ import annotations

from landed import data_dir
from panelkit import jobs
from panelkit.plans import audits, pay
from panelkit.plans.storage import read_csv, work_path

LISTING = "year int, page_no int, row_no int, name string, team string, salary long"


def test_a_player_listed_under_another_first_name_is_corrected(spark):
    # Made-up players: one clear match, one surname with two candidates, one season without statistics.
    salaries = spark.createDataFrame(
        [(y, 1, i, n, "A", 5) for y in (2018, 2019)
         for i, n in enumerate(["Bill Oakes Jr.", "Sam Twin", "Tim Late", "Ann Known", None])], LISTING)
    feeds = spark.createDataFrame(
        [(n, y) for y in (2018, 2019) for n in ("William Oakes", "Al Twin", "Bo Twin", "Ann Known")] + [("Timothy Late", 2018)],
        "name string, year int")
    rows = pay.correct_salary_names(salaries, feeds)
    assert {(r.name, r.name_key) for r in rows.where("corrected").collect()} == {("Bill Oakes Jr.", "william_oakes")}
    assert rows.count() == salaries.count()
    fixes = rows.where("corrected").withColumnRenamed("name_key", "fixed_name")
    fixed = pay.apply_name_fix(salaries, fixes)
    assert fixed.where("name = 'william_oakes'").count() == 2
    assert fixed.columns == salaries.columns and fixed.count() == salaries.count()


def test_a_tenth_of_the_players_rounded_up_are_stars(spark):
    rows = [(2019, 1, i, "x", "A", 10) for i in range(10)] + [(2019, 2, 0, "y", "A", 100), (2019, 2, 1, "z", "Free", 0)]
    found = pay.star_pay_by_season(spark.createDataFrame(rows, LISTING)).collect()
    assert [(r.n_teams, r.median_star_share) for r in found] == [(1, 110 / 200)]


def test_broken_stints_are_kept_whole(spark):
    stints = jobs._bas(spark, data_dir("sf0.001"))
    passed, broken = audits.validate_stints(stints)
    assert broken.columns == [*stints.columns, "rule"]
    assert passed.count() + stints.join(broken, ["slug", "year", "team", "loaded_at"], "left_semi").count() == stints.count()


def test_published_outputs_are_read_back(spark):
    tables = data_dir("sf0.001")
    for _ in range(2):
        holdout = jobs.publish_flagship(spark, tables)
    whole = read_csv(spark, work_path(spark, "published/salary_share_dataset_csv", tables), holdout.schema)
    assert holdout.exceptAll(whole.where("year = 2020")).isEmpty()
    assert whole.where("year = 2020").count() == holdout.count() > 0
    assert whole.where("year <> 2020").count() > 0
