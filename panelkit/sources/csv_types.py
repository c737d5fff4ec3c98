"""CSV files whose column types nobody declared.

Every field decides: one text value makes its column text, wherever it stands.
Codes such as ``06`` keep their zeros, because a number is never written so."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.storage import CSV_OPTIONS

_DIGITS = r"-?(?:0|[1-9][0-9]*)"
_WHOLE = rf"^{_DIGITS}\z"
_NUMBER = rf"^(?:{_DIGITS}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|-?(?:[iI]nf|Infinity))\z"
#: What the columns are, and the type that they are loaded in.
TYPES = {"empty": "string", "whole": "bigint", "decimal": "double", "text": "string"}


def column_types(fields: DataFrame) -> DataFrame:
    """What the text columns of a table hold, from one scan: position (from 1),
    column_name, data_type (one of ``TYPES``) and filled, the fields that are not
    empty.

    Whole numbers have up to 64 bits; a column with a larger one is decimal. A leading zero
    before another digit, or white space, makes a field text."""
    def about(name: str) -> Column:
        c = F.col(f"`{name.replace('`', '``')}`")
        whole = c.rlike(_WHOLE) & c.try_cast("bigint").isNotNull()
        return F.struct(F.count_if(c != "").alias("filled"), F.count_if(whole).alias("whole"),
                        F.count_if(c.rlike(_NUMBER)).alias("number"))

    found = fields.agg(F.array(*[about(c) for c in fields.columns]).alias("found")).select(F.posexplode("found").alias("i", "f"))
    kind = (F.when(F.col("f.filled") == 0, "empty").when(F.col("f.whole") == F.col("f.filled"), "whole")
            .when(F.col("f.number") == F.col("f.filled"), "decimal").otherwise("text"))
    return found.select((F.col("i") + 1).alias("position"), F.get(F.lit(fields.columns), "i").alias("column_name"),
                        kind.alias("data_type"), F.col("f.filled").alias("filled"))


def read_untyped_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """A headed CSV file or folder with the types that its fields have, and what
    :func:`column_types` says about them. Empty fields are null. Quoted fields may
    hold commas, quotes and line breaks."""
    fields = spark.read.options(**(CSV_OPTIONS | {"emptyValue": "", "multiLine": "true"})).csv(path)
    types = column_types(fields)
    columns = []
    for r in types.collect():  # one row per column
        c = F.col(f"`{r.column_name.replace('`', '``')}`")
        columns.append(F.when(c != "", c).cast(TYPES[r.data_type]).alias(r.column_name))
    return fields.select(*columns), types
