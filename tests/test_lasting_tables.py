"""Stored tables keep inputs apart; streams take files of any age; names fold."""

from __future__ import annotations

import os
import unicodedata

from pyspark.sql import functions as F

from panelkit.functions.text import normalize_name
from panelkit.operators.profiling import corr_matrix
from panelkit.plans.storage import quarantine, work_path
from panelkit.streaming.refresh import stream_source


def test_each_input_has_its_own_table_under_the_shared_root(spark):
    one, two = (work_path(spark, "stints", d) for d in ("/landed/a", "/landed/b"))
    assert one != two
    assert one == work_path(spark, "stints", "/landed/a/")
    assert os.path.basename(spark.sparkContext.getCheckpointDir()) not in one


def test_streams_read_files_much_older_than_the_newest(spark, scratch):
    rows = spark.range(3)
    for name in ("new", "old"):
        rows.coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet"))
        os.makedirs(f"{scratch}/landing", exist_ok=True)
        os.link(f"{scratch}/{name}/{part}", f"{scratch}/landing/{name}.parquet")
        if name == "old":
            age = os.stat(f"{scratch}/landing/new.parquet").st_mtime - 30 * 86_400
            os.utime(f"{scratch}/landing/old.parquet", (age, age))
        source = stream_source(spark, f"{scratch}/landing", rows.schema)
        query = source.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/progress")
        query.trigger(availableNow=True).start(f"{scratch}/out").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 6


def test_composed_and_decomposed_accents_share_a_key(spark):
    names = spark.createDataFrame([(unicodedata.normalize(f, "Luka Dončić"),) for f in ("NFC", "NFD")], "name string")
    assert {r[0] for r in names.select(normalize_name("name")).collect()} == {"luka_doncic"}


def test_a_corrected_delivery_empties_its_quarantine(spark, scratch):
    broken = spark.createDataFrame([("a", 2019), ("b", 2020)], "slug string, year int")
    quarantine(spark, broken, f"{scratch}/q")
    assert [r.slug for r in quarantine(spark, broken.where("year = 2020"), f"{scratch}/q").collect()] == ["b"]


def test_correlation_with_a_nearly_constant_column_is_not_one(spark):
    rows = spark.range(1000).select(
        (F.col("id") % 7).cast("double").alias("a"),
        (F.lit(1e9) + F.when(F.col("id") == 5, 1e-7).otherwise(0.0)).alias("b"))
    found = {(r.col_a, r.col_b): r["corr"] for r in corr_matrix(rows, ["a", "b"]).collect()}
    assert found["a", "b"] is None or abs(found["a", "b"]) < 0.5
