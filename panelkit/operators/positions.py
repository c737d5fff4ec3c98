"""Row positions over a whole table without funnelling it through one task."""

from __future__ import annotations

import uuid

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the partition index above this bit and
# the row's index within its partition below it.
_PARTITION_SHIFT = 33
_LOCAL_MASK = (1 << _PARTITION_SHIFT) - 1


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the session's checkpoint
    directory and read it back.

    Used where later steps read the same rows several times (bounds first,
    then the rows), where their values must not be recomputed (row ids,
    task-local counts), and to cut long lineages. The folder is new for every
    call and lies under the cluster's shared ``spark.checkpoint.dir``; a
    session without one is refused rather than given a machine-local folder.
    Unlike ``DataFrame.checkpoint``, the input is computed once, and later
    reads prune columns and push filters into the scan."""
    spark = df.sparkSession
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    path = f"{base.rstrip('/')}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def with_row_positions(df: DataFrame, order_by: Sequence[Column | str], pos_col: str = "pos") -> DataFrame:
    """Number the rows 0, 1, ... in ``order_by`` order.

    The table is range-sorted (balanced partitions, sampled bounds), each row
    gets its partition-local index, the sorted result is materialised once so
    the count pass and the numbering pass see identical partitions, and each
    partition's offset is the running sum of the earlier partitions' counts.
    The offsets table has one row per partition, whatever the data size."""
    ordered = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id())
    stored = materialize(ordered)
    stored = stored.withColumn("_part", F.shiftrightunsigned("_mid", _PARTITION_SHIFT))
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    out = stored.join(F.broadcast(offsets), "_part")
    return out.select(*df.columns, (F.col("_offset") + local).alias(pos_col))


def row_ordinal(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str],
                pos_col: str = "ordinal") -> DataFrame:
    """Zero-based row position within each ``partition_by`` group in
    ``order_by`` order (give a unique order for a deterministic result).

    Rather than a window, which sorts each group inside one task, the rows are
    numbered across the whole table sorted by (group, order) and each group's
    first position, one partial aggregate, is subtracted; a group holding a
    third of the rows is still spread over many tasks."""
    keys = list(partition_by)
    ranked = with_row_positions(df, [*keys, *order_by], "_gpos")
    if not keys:
        return ranked.withColumnRenamed("_gpos", pos_col)
    first = ranked.groupBy(*keys).agg(F.min("_gpos").alias("_first"))
    r, f = ranked.alias("r"), first.alias("f")
    cond = None
    for k in keys:
        c = F.col(f"r.{k}").eqNullSafe(F.col(f"f.{k}"))
        cond = c if cond is None else cond & c
    out = r.join(f, cond, "inner")
    return out.select(*[F.col(f"r.{c}") for c in df.columns], (F.col("_gpos") - F.col("_first")).alias(pos_col))
