"""Find licences by the digests of whole normalised texts.

A text and its lines are normalised alike: lower case, no copyright lines, one
space for every run of characters other than letters and digits, and one form
for spellings that count as the same. Their digests are then hash-joined to
those of known licence texts. Only a whole text or a whole line can match, so a
document that merely quotes part of a licence does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.license_texts import EQUIVALENT_SPELLINGS, LICENSE_TEXTS
from panelkit.operators.positions import materialize

#: "Copyright 2020 A. Name", "(c) A. Name", "© 2020", or "All rights reserved" alone on a line.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}©(\n]*(?:copyright\b(?! (?:notice|holder|owner))|\(c\)|©|all rights reserved)[^\n]*$"


def normalised_lines(text: Column) -> Column:
    """The text in its normal form, with its line breaks."""
    out = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for variant, standard in EQUIVALENT_SPELLINGS:
        out = F.replace(out, F.lit(variant), F.lit(standard))
    return out


def joined_lines(lines: Column) -> Column:
    """Normal form without line breaks. A spelling that was broken over two
    lines is made equal here."""
    out = F.regexp_replace(lines, r"[ \n]+", " ")
    for variant, standard in EQUIVALENT_SPELLINGS:
        if " " in variant.strip():
            out = F.replace(out, F.lit(variant), F.lit(standard))
    return F.trim(out)


def known_digests(spark: SparkSession, texts: Sequence[tuple[str, str]]) -> DataFrame:
    """license and digest of each known text."""
    known = spark.createDataFrame(list(texts), "license string, text string")
    return known.select("license", F.sha2(joined_lines(normalised_lines(F.col("text"))), 256).alias("known")).distinct()


def scan_licenses(docs: DataFrame, texts: Sequence[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """Per document: doc_id, text_digest (of its normal form), license (if the
    whole text is a known one, else null) and notices, the licences that single
    lines of it state, in order and without repeats.

    Null texts count as empty and match nothing. Documents under one id share
    their notices; so do those without an id."""
    known = known_digests(docs.sparkSession, texts)
    longest = 2 * max((len(t) for _, t in texts), default=0)
    # The texts are normalised once; what is stored are digests.
    lines = docs.select("doc_id", normalised_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    # A line much longer than every known text cannot equal one.
    short = F.filter(F.split("lines", "\n"), lambda x: (F.length(x) > 1) & (F.length(x) <= longest))
    digests = materialize(lines.select(
        "doc_id", F.sha2(joined_lines(F.col("lines")), 256).alias("text_digest"),
        F.transform(short, lambda x: F.sha2(joined_lines(x), 256)).alias("line_digests")))

    found = digests.select(F.col("doc_id").alias("id"), F.explode("line_digests").alias("digest"))
    notices = found.join(known, F.col("digest") == F.col("known")).groupBy("id").agg(
        F.array_sort(F.collect_set("license")).alias("found"))
    whole = digests.select("doc_id", "text_digest").join(known, F.col("text_digest") == F.col("known"), "left")
    return whole.join(notices, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "text_digest", "license", F.coalesce("found", F.array().cast("array<string>")).alias("notices"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document is or states."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
