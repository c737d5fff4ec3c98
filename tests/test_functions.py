"""Scalar clean-up functions on literal cases, and properties of the name key."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelkit.functions.text import (
    ascii_fold,
    coerce_int,
    html_text,
    normalize_name,
    parse_currency,
    parse_whole_number,
    season_end_year,
    strip_after_comma,
)
from panelkit.sources.markup import page_count


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_after_comma(spark):
    assert one_col(spark, ["A B, Jr., PG", "No Comma", None], strip_after_comma) == ["A B", "No Comma", None]


def test_parse_currency(spark):
    got = one_col(spark, ["$1,250,000 ", "", "n/a", "--", " $7 ", "1.5", "99999999999999999999"], parse_currency)
    assert got == [1250000, None, None, None, 7, None, None]


def test_cap_amount_drops_inner_spaces(spark):
    got = one_col(spark, ["$49,300,000 ", "$1 000"], lambda c: parse_whole_number(c, "$, ", trim=False))
    assert got == [49300000, 1000]


def test_coerce_int(spark):
    assert one_col(spark, ["12", "+7", "1.5", "$5", " -3 ", ""], coerce_int) == [12, 7, None, None, -3, None]


def test_season_end_year(spark):
    got = one_col(spark, ["1984-85", "1999-00", "2009-10", "2019", "bad", None], season_end_year)
    assert got == [1985, 2000, 2010, 2019, None, None]


def test_normalize_name_cases(spark):
    got = one_col(spark, ["Đuro D’Šarić Jr.*", "Aña O'Neil*", "B.J. Smith-Lee", "Ana ONeil", "Łukasz Øst Straße",
                          "Rur  Chaythdribien ", "Σωκράτης"], normalize_name)
    assert got == ["duro_dsaric_jr", "ana_oneil", "bj_smith-lee", "ana_oneil", "lukasz_ost_strasse",
                   "rur__chaythdribien_", "σωκράτης"]


def test_html_text_decodes_once(spark):
    got = one_col(spark, ['<a href="x">A &amp; B</a>, PG', "&amp;lt;", "O&#39;Neil &eacute;", None], html_text)
    assert got == ["A & B, PG", "&lt;", "O'Neil é", None]


def test_page_count(spark):
    docs = [
        '<div class="page-numbers">1 of 12</div>',
        '<div class="nav page-numbers big"><span>3</span> of <b>7</b></div>',
        "<!-- <div class=\"page-numbers\">1 of 99</div> --><p class='page-numbers'> 2 of 5 </p>",
        '<div class="page-numbers-x">1 of 4</div>',
        '<div class="page-numbers">1 of many</div>',
        "no element",
    ]
    assert one_col(spark, docs, page_count) == [12, 7, 5, None, None, None]


names = st.text(alphabet=st.sampled_from(list("AaBbÉéñØøßŁł’'*. -Σz")), max_size=12)


@settings(max_examples=30, deadline=None)
@given(st.lists(names, min_size=1, max_size=8))
def test_name_key_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", normalize_name("v").alias("k"), normalize_name(normalize_name("v")).alias("kk")).collect()
    for r in rows:
        assert r.k == r.kk
        assert not any(ch in r.k for ch in " *.'") and not any("A" <= ch <= "Z" for ch in r.k)


def test_fold_is_ascii_for_latin(spark):
    latin = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝàáâãäåçèéêëìíîïñòóôõöùúûüýÿĀāĂăĄąĆćČčĎďĒēĘęĚěĞğĪīıĶķĹĺĽľŃńŇňŌōŐőŔŕŘřŚśŞşŠšŢţŤťŪūŮůŰűŹźŻżŽž"
    (out,) = one_col(spark, [latin], ascii_fold)
    assert out.isascii() and len(out) == len(latin)
