"""Table extraction from stored pages, on invented documents."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from panelkit.plans import audits as au
from panelkit.plans import salaries as sal
from panelkit.sources import markup
from panelkit.sources.markup import page_count, table_cells

T0 = dt.datetime(2020, 1, 1)
SCHEMA = "page_id bigint, year int, page_no int, url string, fetched_at timestamp, http_status int, html string"

# Invented listing with the awkward parts of real pages: a script and a comment
# holding <tr> text, a repeated header, an entity, a short row, a long row, an
# unparseable amount, omitted closing tags and an upper-case tag.
DOC = (
    "<html><head><script>var t = \"<tr><td>RK</td><td>NAME</td></tr>\";</script></head><body>"
    "<!-- <tr><td>0</td><td>Ghost, C</td><td></td><td>$0</td></tr> -->"
    "<table><tr class='colhead'><th>RK</th><th>NAME</th><th>TEAM</th><th>SALARY</th></tr>"
    "<tr><td>1</td><td><a href='#'>Zed D&#39;Ark</a><span></span>, PG</td><td>T1</td><td>$1,000 </td></tr>"
    "<tr><td>2</td><td>Short Row, C</td><td>T2</td></tr>"
    "<TR><td>RK</td><td>NAME</td><td>TEAM</td><td>SALARY</td></TR>"
    "<tr><td>3<td>Open Cells, F<td>T3<td>--"
    "<tr><td>4</td><td>Long Row, G</td><td>T4</td><td>$5</td><td>extra</td></tr>"
    "</table><div class='page-numbers'>1 of 1</div></body></html>"
)


def pages(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_salary_rows(spark):
    p = pages(spark, [(1, 2020, 1, "u/", T0, 200, DOC)])
    got = sal.salary_table(p).orderBy("row_no").collect()
    assert [r.row_no for r in got] == [1, 2, 4, 5]
    assert [r.name for r in got] == ["Zed D'Ark", "Short Row", "Open Cells", "Long Row"]
    assert [r.salary for r in got] == [1000, None, None, 5]
    assert [r.ragged for r in got] == [False, True, False, True]
    assert got[0].name_raw == "Zed D'Ark, PG" and got[1].salary_raw is None and got[2].salary_raw == "--"
    ragged = au.ragged_salary_rows(sal.salary_rows(p)).orderBy("row_no").collect()
    assert [(r.row_no, r.n_cells, r.n_header) for r in ragged] == [(2, 3, 4), (5, 5, 4)]


def test_latest_good_fetch_wins(spark):
    other = DOC.replace("$1,000 ", "$2,000")
    failed = "<html><h1>503</h1></html>"
    p = pages(spark, [
        (1, 2020, 1, "u/", T0, 200, DOC),
        (2, 2020, 1, "u/", T0 + dt.timedelta(days=1), 200, other),
        (3, 2020, 1, "u/", T0 + dt.timedelta(days=2), 503, failed),
    ])
    got = sal.salary_table(p).where("row_no = 1").collect()
    assert [r.salary for r in got] == [2000]
    fails = sal.failed_fetches(p).collect()
    assert [(r.page_id, r.reason, r.recovered) for r in fails] == [(3, "status", False)]


def test_cells_long_form(spark):
    p = pages(spark, [(7, 2020, 1, "u/", T0, 200, DOC), (8, 2020, 2, "u/", T0, 503, "<p>none</p>")])
    cells = table_cells(p, ["page_id"])
    assert cells.where("page_id = 8").count() == 0
    row = {r.col_idx: r for r in cells.where("page_id = 7 AND row_idx = 1").collect()}
    assert row[0].header == "RK" and row[0].value == "1" and row[0].value_int is None
    assert row[1].header == "NAME" and row[1].value_int is None
    long = {r.col_idx: r for r in cells.where("page_id = 7 AND row_idx = 5").collect()}
    assert long[4].header is None and long[4].value == "extra"


def test_manifest(spark):
    p = pages(spark, [
        (1, 2020, 1, "https://x/y/2020/", T0, 200, DOC.replace("1 of 1", "1 of 3")),
        (2, 2020, 3, "https://x/y/2020/page/3", T0, 503, "<p>busy</p>"),
        (3, 2020, 4, "https://x/y/2020/page/4", T0, 200, DOC),
        (4, 2021, 2, "https://x/y/2021/page/2", T0, 200, DOC),
    ])
    got = [(r.year, r.page_no, r.url, r.fetched) for r in sal.page_manifest(p).orderBy("year", "page_no").collect()]
    assert got == [
        (2020, 1, "https://x/y/2020/", True),
        (2020, 2, "https://x/y/2020/page/2", False),
        (2020, 3, "https://x/y/2020/page/3", False),
    ]


def test_nested_tables_keep_all_cells(spark):
    doc = ("<table><tr><th>A</th><th>B</th><th>C</th></tr><tr><td>1</td>"
           "<td>x<table><tr><td>in</td><td>ner</td></tr></table>y</td><td>3</td></tr></table><tr><td>loose")
    cells = table_cells(pages(spark, [(1, 2020, 1, "u/", T0, 200, doc), (2, 2020, 1, "u/", T0, 200, None)]), ["page_id"])
    got = [(r.row_idx, r.value) for r in cells.orderBy("page_id", "row_idx", "col_idx").collect()]
    assert got == [(0, "A"), (0, "B"), (0, "C"), (1, "1"), (1, "xinnery"), (1, "3"), (2, "in"), (2, "ner"), (3, "loose")]


def test_page_count_reads_the_whole_element(spark):
    docs = {
        "<div class='page-numbers'><div>1</div> of 7</div> of 9": 7,
        "<p class=page-numbers>1 of&nbsp;7</p>": 7,
        "<div class='a page-numbers b'>1 of many</div>": None,
        "<div class='page-numbers-x'>1 of 2</div>": None,
        None: None,
    }
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, html string")
    got = rows.select("i", page_count("html").alias("n")).orderBy("i").collect()
    assert [r.n for r in got] == list(docs.values())


def test_rows_of_a_large_batch_come_in_pieces():
    docs = [DOC + " " * 10_000, None, ""] * 1000
    pieces = list(markup._rows_with_header.func(iter([pa.array(docs), pa.array([], pa.string())])))
    assert sum(map(len, pieces)) == len(docs) and max(map(len, pieces)) < 400
    rows = [row for piece in pieces for row in piece.to_pylist()]
    assert [len(r) for r in rows] == [8, 0, 0] * 1000  # scripts and comments are removed before
    assert all(r == rows[0] for r in rows[::3])
