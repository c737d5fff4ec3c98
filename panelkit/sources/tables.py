"""Readers for the landed tables.

A table named ``t`` lives at ``<tables_dir>/t.parquet`` (a file or a directory of
part files, optionally ``year=`` partitioned). Reads are lazy: filters and
column selections made later reach the Parquet scan as pushed filters and a
pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_seasons(
    spark: SparkSession, tables_dir: str, name: str, first: int, last: int
) -> DataFrame:
    """Rows of a stint feed whose season lies in ``[first, last]``.

    The range predicate is pushed to the scan: on ``year=``-partitioned files it
    prunes whole directories, on plain files it skips row groups by statistics.
    """
    return read_table(spark, tables_dir, name).where(F.col("year").between(first, last))


def from_records(spark: SparkSession, data, schema) -> DataFrame:
    """A small table from records (a list of tuples or dicts) or from a dict of
    equal-length column lists, with a declared schema. Meant for dimensions
    such as literal cap rows; large inputs belong in landed files."""
    if isinstance(data, dict):
        names = list(data)
        lengths = {len(data[n]) for n in names}
        if len(lengths) > 1:
            raise ValueError("column lists differ in length")
        data = list(zip(*[data[n] for n in names]))
    return spark.createDataFrame(data, schema)
