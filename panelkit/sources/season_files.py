"""One table from season files that were written by different versions of a feed.

Over the years a feed gains columns, loses some, renames others and changes their
types. Files are grouped by what their columns look like; each group is brought to
the declared columns and the groups are stacked by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.combine import union_by_name
from panelkit.operators.shaping import cast_columns, rename_columns


def season_folders(spark: SparkSession, root: str, season: str = "year") -> list[str]:
    """The folders ``<season>=<value>`` under ``root``, on any file system that
    Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(path) if s.isDirectory()]
    return [f"{root.rstrip('/')}/{name}" for name in sorted(names) if name.startswith(f"{season}=")]


def exact_cast(column: str, to: T.DataType) -> Column:
    """The column in another type. A value that the type cannot hold stops the job
    instead of getting lost."""
    value = F.col(column).try_cast(to)
    lost = F.col(column).isNotNull() & value.isNull()
    message = F.concat(F.lit(f"{column} is no {to.simpleString()}: "), F.col(column).cast("string"))
    return F.when(lost, F.raise_error(message).cast(to)).otherwise(value).alias(column)


def read_season_files(spark: SparkSession, root: str, columns: T.StructType, aliases: Mapping[str, str],
                      season: str = "year") -> DataFrame:
    """All rows of the Parquet files under ``root``, one folder per season.

    The result has ``columns`` in their types, null where a season lacks one, and
    after them any others that some season has (as text if seasons disagree on the
    type). ``aliases`` maps other names of columns to the declared ones; ``season``
    comes from the folder's name."""
    layouts: dict[str, list[str]] = {}
    for folder in season_folders(spark, root, season):
        layouts.setdefault(spark.read.parquet(folder).schema.json(), []).append(folder)
    groups = [rename_columns(spark.read.option("basePath", root).parquet(*folders), aliases) for folders in layouts.values()]
    kinds: dict[str, set[str]] = {}
    for f in (f for g in groups for f in g.schema if f.name not in columns.names):
        kinds.setdefault(f.name, set()).add(f.dataType.simpleString())
    mixed = {c for c, types in kinds.items() if len(types) > 1}
    groups = [g.select(*[exact_cast(f.name, columns[f.name].dataType) if f.name in columns.names
                         else f.name for f in g.schema]) for g in groups]
    groups = [cast_columns(g, {c: "string" for c in mixed if c in g.columns}) for g in groups]
    return union_by_name([spark.createDataFrame([], columns), *groups])
