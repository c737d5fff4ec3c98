"""Season files with different columns, and CSV files without declared types."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from panelkit.sources.csv_types import read_untyped_csv
from panelkit.sources.season_files import read_season_files

COLUMNS = T.StructType().add("year", "integer").add("name", "string").add("points", "long").add("started", "long")


def store(spark, root, year, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/year={year}")


def test_seasons_are_stacked_by_name(spark, scratch):
    store(spark, scratch, 2009, [("Al ", 5), (None, None)], "name string, points long")
    store(spark, scratch, 2010, [("7", "Bo", 1, 3), ("12", "Bo", 1, 3)], "points string, player string, started int, note int")
    store(spark, scratch, 2011, [(2, "x", "Cy", 9)], "started long, note string, name string, points long")
    found = read_season_files(spark, scratch, COLUMNS, {"player": "name"})
    assert found.dtypes == [("year", "int"), ("name", "string"), ("points", "bigint"), ("started", "bigint"), ("note", "string")]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        (2009, "Al ", 5, None, None), (2009, None, None, None, None), (2010, "Bo", 7, 1, "3"), (2010, "Bo", 12, 1, "3"),
        (2011, "Cy", 9, 2, "x")], key=repr)


def test_a_value_that_does_not_fit_its_type_stops_the_job(spark, scratch):
    store(spark, scratch, 2010, [("7",), ("7 or so",)], "points string")
    with pytest.raises(Exception, match="points is no bigint: 7 or so"):
        read_season_files(spark, scratch, COLUMNS, {}).collect()


def test_no_seasons_give_an_empty_table(spark, scratch):
    assert read_season_files(spark, scratch, COLUMNS, {}).count() == 0


CASES = {  # fields of one column, and what they make it
    "whole": (["1", "-20", "", "0", "9223372036854775807"], "whole", "bigint"),
    "long": (["1", "9223372036854775808"], "decimal", "double"),
    "real": (["1", "-0.5", "1.5E-7", "-Infinity"], "decimal", "double"),
    "code": (["06", "12", "11"], "text", "string"),
    "space": (["1", "2 "], "text", "string"),
    "line end": (["1", '"2\n"'], "text", "string"),
    "rare": (["1", "2", "3", "n/a"], "text", "string"),
    "comma, \"`quote": (['"a,b"', '"say ""hi"""', '"two\nlines"'], "text", "string"),
    "nothing": (["", '""'], "empty", "string"),
    "plus": (["+1"], "text", "string"),
}


def test_types_follow_from_all_fields(spark, scratch):
    height = max(len(fields) for fields, _, _ in CASES.values())
    quoted = ['"' + name.replace('"', '""') + '"' for name in CASES]
    lines = [",".join([*quoted, "key"])] + [
        ",".join([*((fields + [""] * height)[i] for fields, _, _ in CASES.values()), "k"]) for i in range(height)]
    with open(f"{scratch}/made up.csv", "w", newline="") as out:
        out.write("\n".join(lines))
    table, types = read_untyped_csv(spark, f"{scratch}/made up.csv")
    found = {r.column_name: r for r in types.collect()}
    assert [found[n].position for n in CASES] == list(range(1, len(CASES) + 1))
    assert {n: found[n].data_type for n in CASES} == {n: kind for n, (_, kind, _) in CASES.items()}
    assert {n: found[n].filled for n in CASES} == {n: sum(f not in ("", '""') for f in fields) for n, (fields, _, _) in CASES.items()}
    assert dict(table.dtypes) == {n: kind for n, (_, _, kind) in CASES.items()} | {"key": "string"}
    rows = table.collect()
    assert [r[0] for r in rows] == [1, -20, None, 0, 9223372036854775807]
    assert [r["comma, \"`quote"] for r in rows][:3] == ["a,b", 'say "hi"', "two\nlines"]
    assert [r["code"] for r in rows][:2] == ["06", "12"]
