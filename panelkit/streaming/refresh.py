"""Structured Streaming jobs that keep stored tables current as deliveries arrive.

Each source is a file stream over the landing folder. ``foreachBatch`` merges
a micro-batch into a year-partitioned stored table (latest version per key
wins) and then recomputes only the seasons the batch touched. Progress is
checkpointed; a restart replays at most the last uncommitted batch, and since
every merge and recompute is idempotent, nothing is lost or counted twice.
Arrival order does not matter: an older version arriving late loses to the
stored newer one.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelkit.plans import dataset as ds
from panelkit.plans import salaries as sal
from panelkit.plans import stats as st
from panelkit.plans import storage as sto
from panelkit.sources.schemas import ADVANCED_STINTS, BASIC_STINTS, SALARY_PAGES, STINT_KEY



def latest_load() -> list[Column]:
    return [F.col("loaded_at").desc()]


CURRENT_PAGE_COLUMNS = ["year", "page_no", "page_id", "url", "fetched_at", "html"]


def stream_source(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None):
    """A file stream over ``path``: a landing folder, or one landed file (made
    a one-file glob, since a stream's base path must be a folder)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    # By default the source skips files a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _seasons(batch: DataFrame) -> list[int]:
    """The seasons a micro-batch touches: one row per season, small by nature."""
    return [r[0] for r in batch.select("year").distinct().collect() if r[0] is not None]


def _start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def upsert_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    table: str,
    checkpoint: str,
    keys: Sequence[str] = STINT_KEY,
    order_by: Sequence[Column] | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``table`` the current version of every key of the feed at ``source``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        sto.upsert_latest(batch.sparkSession, batch, table, keys, order_by or latest_load())

    stream = stream_source(spark, source, schema, max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if sto.path_exists(spark, path):
        return sto.read_stored(spark, path, schema)
    return spark.createDataFrame([], schema)


def pages_extract_stream(
    spark: SparkSession,
    source: str,
    pages_table: str,
    rows_table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``rows_table`` the salary rows of the latest good fetch of every
    page: each batch merges its good fetches into ``pages_table`` and re-parses
    the seasons it touched."""
    page_schema = T.StructType([f for f in SALARY_PAGES.fields if f.name in CURRENT_PAGE_COLUMNS])
    page_schema = T.StructType([page_schema[c] for c in CURRENT_PAGE_COLUMNS])

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        good = batch.where(F.col("http_status") == sal.GOOD_STATUS).select(*CURRENT_PAGE_COLUMNS)
        seasons = _seasons(good)
        if not seasons:
            return
        pages = sto.upsert_latest(s, good, pages_table, sal.PAGE_KEY, sal.latest_fetch(), "html", "page_id")
        rows = sal.typed_salaries(sal.listing_rows(pages.where(F.col("year").isin(seasons))))
        for season in seasons:
            sto.replace_season(rows, rows_table, season)

    stream = stream_source(spark, source, SALARY_PAGES, max_files_per_trigger)
    return _start(stream, handle, checkpoint, available_now)


def dataset_refresh_streams(
    spark: SparkSession,
    sources: dict[str, str],
    cap_history: DataFrame,
    root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Keep the salary-share dataset at ``root/dataset`` current while the
    advanced and basic stints and the salary pages (``sources`` by table name)
    keep arriving. Each batch updates its current table, then recomputes the
    dataset for the seasons it touched from the current tables and replaces
    exactly those seasons. One lock serialises the three sources' merges, so
    a recompute always sees a consistent set of current tables."""
    lock = threading.Lock()
    tables = {
        "advanced_stints": (f"{root}/advanced_stints", ADVANCED_STINTS),
        "basic_stints": (f"{root}/basic_stints", BASIC_STINTS),
    }
    pages_table = f"{root}/salary_pages"
    page_schema = T.StructType([SALARY_PAGES[c] for c in CURRENT_PAGE_COLUMNS])
    dataset_path = f"{root}/dataset"
    caps = sal.cap_table(spark, cap_history)

    def recompute(s: SparkSession, seasons: list[int]) -> None:
        in_seasons = F.col("year").isin(seasons)
        adv = _read_or_empty(s, tables["advanced_stints"][0], ADVANCED_STINTS).where(in_seasons)
        bas = _read_or_empty(s, tables["basic_stints"][0], BASIC_STINTS).where(in_seasons)
        pages = _read_or_empty(s, pages_table, page_schema).where(in_seasons)
        fresh = ds.salary_share_dataset(
            st.season_stats(adv, bas), sal.typed_salaries(sal.listing_rows(pages)), caps
        )
        for season in seasons:
            sto.replace_season(fresh, dataset_path, season)

    def stint_handler(name: str):
        path = tables[name][0]

        def handle(batch: DataFrame, batch_id: int) -> None:
            s = batch.sparkSession
            seasons = _seasons(batch)
            if not seasons:
                return
            with lock:
                sto.upsert_latest(s, batch, path, STINT_KEY, latest_load())
                recompute(s, seasons)

        return handle

    def pages_handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        good = batch.where(F.col("http_status") == sal.GOOD_STATUS).select(*CURRENT_PAGE_COLUMNS)
        seasons = _seasons(good)
        if not seasons:
            return
        with lock:
            sto.upsert_latest(s, good, pages_table, sal.PAGE_KEY, sal.latest_fetch(), "html", "page_id")
            recompute(s, seasons)

    queries = []
    for name in ("advanced_stints", "basic_stints"):
        stream = stream_source(spark, sources[name], tables[name][1], max_files_per_trigger)
        queries.append(_start(stream, stint_handler(name), f"{root}/_checkpoints/{name}", available_now))
    stream = stream_source(spark, sources["salary_pages"], SALARY_PAGES, max_files_per_trigger)
    queries.append(_start(stream, pages_handle, f"{root}/_checkpoints/salary_pages", available_now))
    return queries
