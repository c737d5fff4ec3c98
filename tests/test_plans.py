"""Shapes of the physical plans that matter at scale."""

from __future__ import annotations

import contextlib
import io

from landed import data_dir
from panelkit import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dataset_plan(spark):
    p = plan(jobs.salary_share_dataset(spark, data_dir("sf0.01")))
    # Season range and the combined-totals filter reach both stint scans.
    assert p.count("GreaterThanOrEqual(year,2011)") == 3 and "Not(EqualTo(team,TOT))" in p
    # Only good fetches of those seasons have their documents read, and the
    # page parse is one Arrow-batched Python step.
    lines = p.splitlines()
    html_scans = [i for i, line in enumerate(lines) if line.startswith("ReadSchema:") and "html:string" in line]
    assert len(html_scans) == 1
    pushed = lines[html_scans[0] - 1]
    assert "EqualTo(http_status,200)" in pushed and "GreaterThanOrEqual(year,2011)" in pushed
    assert p.count("ArrowEvalPython (") == 1 and "BatchEvalPython" not in p
    # The current fetch of each page is picked from the fetch metadata and
    # the documents are semi-joined to it, not shuffled to pick a version.
    assert "Join type: LeftSemi" in p
    # Version selection drops repeats before the shuffle.
    assert "WindowGroupLimit" in p and "Partial" in p
    # The cap table (one row per season) is broadcast.
    assert "BroadcastHashJoin" in p


def test_scans_read_only_needed_columns(spark):
    p = plan(jobs.traded_player_seasons(spark, data_dir("sf0.01")))
    schema = [line for line in p.splitlines() if line.startswith("ReadSchema:")][0]
    assert schema == "ReadSchema: struct<slug:string,name:string,year:int,team:string,loaded_at:timestamp>"


def test_collapse_is_partial_aggregate(spark):
    p = plan(jobs.collapse_basic_seasons(spark, data_dir("sf0.01")))
    assert "partial_sum" in p and "SortAggregate" not in p


def test_documents_stay_out_of_exchanges(spark):
    """Pages are counted, parsed and chosen without moving their documents."""
    for job in (jobs.salary_page_manifest, jobs.salary_table_from_pages):
        p = plan(job(spark, data_dir("sf0.01")))
        moved = [block for block in p.split("\n\n") if "Exchange" in block.splitlines()[0]]
        assert moved and not any("html" in block for block in moved)
