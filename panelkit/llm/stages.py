"""What the stages of a corpus pipeline share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``dropped``. Rows without an id
    stay. Only ids are joined to the texts, and no other column matters."""
    return docs.alias("docs").join(dropped.select("doc_id").alias("dropped"), F.col("docs.doc_id") == F.col("dropped.doc_id"), "left_anti")
