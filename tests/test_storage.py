"""Stored tables: upserts, CSV round trips, season rebuilds and streams.

Rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from landed import data_dir
from panelkit.plans import storage as sto
from panelkit.sources.schemas import BASIC_STINTS
from panelkit.sources.tables import read_table
from panelkit.streaming import refresh as rf

T = [dt.datetime(2020, 1, d) for d in range(1, 5)]
SCHEMA = "slug string, year int, team string, minutes_played bigint, loaded_at timestamp"


def stints(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def latest():
    return [F.col("loaded_at").desc()]


def table(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("slug", "year", "team", "minutes_played").collect())


def test_upsert_latest_wins_and_reruns(spark, scratch):
    path = os.path.join(scratch, "t")
    first = stints(spark, [("a", 2019, "X", 10, T[1]), ("a", 2019, "X", 10, T[1]), ("b", 2020, "Y", 5, T[0])])
    sto.upsert_latest(spark, first, path, ["slug", "year", "team"], latest())
    # An older version arriving late changes nothing; a newer one replaces.
    late = stints(spark, [("a", 2019, "X", 99, T[0]), ("b", 2020, "Y", 7, T[2])])
    sto.upsert_latest(spark, late, path, ["slug", "year", "team"], latest())
    want = [("a", 2019, "X", 10), ("b", 2020, "Y", 7)]
    assert table(spark, path) == want
    sto.upsert_latest(spark, late, path, ["slug", "year", "team"], latest())
    assert table(spark, path) == want
    assert sorted(d for d in os.listdir(path) if not d.startswith("_")) == ["year=2019", "year=2020"]


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    rows = [
        ('a, "quoted" name', " edge spaces ", 1.0 / 3.0, 12345678901),
        ("Ñoño Žić", "", 1e-300, None),
        (None, "line\nbreak", None, 0),
    ]
    df = spark.createDataFrame(rows, "name string, team string, share double, salary bigint")
    path = os.path.join(scratch, "csv")
    sto.write_csv(df, path)
    sto.write_csv(df, path)
    back = sto.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_replace_one_season(spark, scratch):
    path = os.path.join(scratch, "ds")
    df = spark.createDataFrame([(2018, "x", 1.0), (2019, "y", 2.0), (2019, "z", 3.0)], "year int, name string, v double")
    sto.store_dataset(df, path)
    fresh = spark.createDataFrame([(2019, "w", 9.0), (2018, "ignored", 0.0)], "year int, name string, v double")
    sto.replace_season(fresh, path, 2019)
    sto.replace_season(fresh, path, 2019)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("year", "name", "v").collect())
    assert got == [(2018, "x", 1.0), (2019, "w", 9.0)]
    sto.replace_season(fresh.where("year = 2020"), path, 2019)
    assert [r.year for r in spark.read.parquet(path).collect()] == [2018]


def test_stream_upsert_any_arrival_order_and_restart(spark, scratch):
    src = read_table(spark, data_dir("sf0.001"), "basic_stints")
    landing = os.path.join(scratch, "landing")
    # Deliveries land newest first, in three files.
    ordered = src.orderBy(F.col("loaded_at").desc())
    parts = ordered.randomSplit([1.0, 1.0, 1.0], seed=5)
    out, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    for i, part in enumerate(parts[:2]):
        part.write.mode("append").parquet(landing)
    rf.upsert_stream(spark, landing, BASIC_STINTS, out, ckpt, max_files_per_trigger=1).awaitTermination()
    # Restart after more files landed: only the new files are read.
    parts[2].write.mode("append").parquet(landing)
    rf.upsert_stream(spark, landing, BASIC_STINTS, out, ckpt).awaitTermination()
    got = spark.read.parquet(out).select(*BASIC_STINTS.names)
    from panelkit.operators.versions import current_rows
    want = current_rows(src)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
