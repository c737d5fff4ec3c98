"""Stored tables: current-version upserts, quarantine, CSV and season rebuilds.

Stored tables are Parquet partitioned by ``year``. A merge touches only the
seasons present in the incoming rows: it reads those partitions (partition
pruning), merges them with the delivery, materialises the result once, and
replaces exactly those partitions (dynamic partition overwrite). Merging the
same delivery twice gives the same table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.positions import materialize
from panelkit.operators.versions import latest_documents, latest_versions

PARTITION = "year"


def work_path(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder of the stored table ``name`` that is kept for the landed
    tables in ``tables_dir``: each input has its own.

    It lies under the shared folder of ``spark.checkpoint.dir`` itself, not in
    the new folder that Spark makes there for every session, so later sessions
    find the table and the progress of its streams."""
    session_dir = spark.sparkContext.getCheckpointDir()
    if not session_dir:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = session_dir.rstrip("/").rpartition("/")[0]
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{root}/tables/{source}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored year-partitioned table, columns in ``schema`` order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_partitions(df: DataFrame, path: str) -> None:
    """Replace the partitions present in ``df``; other seasons stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(PARTITION).parquet(path))


def upsert_latest(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[Column],
    document: str | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Merge ``incoming`` into the stored table at ``path``: per key, the row
    first in ``order_by`` (latest) wins, whether stored or incoming. Returns
    the stored table. For rows that carry a whole ``document``, name it and their
    ``row_id``: see :func:`~panelkit.operators.versions.latest_documents`."""
    schema = incoming.schema

    def latest(rows: DataFrame) -> DataFrame:
        return latest_documents(rows, keys, order_by, document, row_id) if document else latest_versions(rows, keys, order_by)

    batch = latest(incoming)
    if path_exists(spark, path):
        seasons = batch.select(PARTITION).distinct()
        stored = read_stored(spark, path, schema).join(F.broadcast(seasons), PARTITION, "left_semi")
        if document:  # a row that is delivered again
            stored = stored.join(batch.select(row_id), row_id, "left_anti").select(*schema.names)
        batch = latest(stored.unionByName(batch))
    # Written from a materialised copy: the merge reads the partitions it replaces.
    write_partitions(materialize(batch), path)
    return read_stored(spark, path, schema)


def quarantine(spark: SparkSession, violations: DataFrame, path: str) -> DataFrame:
    """Write the rule violations of a whole delivery, replacing those of the
    earlier one, also in seasons that no longer have any; returns them."""
    store_dataset(violations, path)
    return read_stored(spark, path, violations.schema)


# --- CSV --------------------------------------------------------------------

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    # Keep names and amounts with edge spaces exactly as they are.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Null is an empty unquoted field; an empty string is written as "".
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV without an index column, replacing earlier output. The output
    is a folder of part files, one per partition, written in parallel."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# On read, the parser hands an unquoted empty field over as this marker and a
# quoted empty field as "", so that only the first becomes null. (A field whose
# whole text is this control character would also read as null.)
_READ_NULL = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with declared types. Quoted fields may hold commas,
    quotes and line breaks; an empty unquoted field is null and ``""`` is an
    empty string."""
    opts = dict(CSV_OPTIONS, nullValue=_READ_NULL, emptyValue="", multiLine="true")
    return spark.read.schema(schema).options(**opts).csv(path)


def with_line_numbers(df: DataFrame, line_col: str = "line_no", first_data_line: int = 2) -> DataFrame:
    """Number freshly read one-record-per-line text rows by their line in the
    source file. Each input split is numbered locally; a split's offset is the
    count of rows in earlier splits of the same file, from a table with one
    row per split."""
    from pyspark.sql import Window

    x = df.withColumns({
        "_file": F.input_file_name(),
        "_block": F.input_file_block_start(),
        "_mid": F.monotonically_increasing_id(),
    })
    x = materialize(x)
    blocks = x.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = x.join(F.broadcast(offsets), ["_file", "_block"])
    line = (F.col("_off") + F.col("_mid") - F.col("_first") + F.lit(first_data_line)).cast("long")
    return out.select(line.alias(line_col), *df.columns)


CAP_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ["Year", "Cap", "Cap_2015"]])


def read_cap_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """The cap history in its source form (quoted amounts with commas, CRLF
    line ends, possibly no final newline), with each row's line number."""
    opts = dict(CSV_OPTIONS, nullValue=_READ_NULL, emptyValue="")
    raw = spark.read.schema(CAP_CSV_SCHEMA).options(**opts).csv(path)
    return with_line_numbers(raw)


# --- season rebuilds ------------------------------------------------------------

def store_dataset(df: DataFrame, path: str) -> None:
    """Store a dataset partitioned by season, replacing any earlier copy."""
    df.write.mode("overwrite").partitionBy(PARTITION).parquet(path)


def replace_season(df: DataFrame, path: str, season: int) -> None:
    """Replace one season of a stored dataset with ``df``'s rows of that
    season, even when there are none; other seasons are untouched."""
    rows = df.where(F.col(PARTITION) == season).drop(PARTITION)
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{PARTITION}={season}")
