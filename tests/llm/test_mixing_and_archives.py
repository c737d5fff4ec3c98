"""Source mixing and web archives."""

from __future__ import annotations

import io
import zipfile

from panelkit.llm import archives, mixing, zipfiles


def test_the_mix_spends_each_budget_exactly(documents, words):
    sources = {i: None if i % 10 == 0 else "ab"[i % 3 > 0] for i in range(300)}
    rows = mixing.mix_sources(documents([" ".join(words(i, i % 40)) for i in range(300)], sources=sources)).collect()
    sizes = {s: sum(r["size"] for r in rows if r.source == s) for s in ("a", "b", None)}
    level = {"a": 5, "b": 2, None: 1}
    shares = {s: sum(sizes.values()) * w / 8 for s, w in level.items()}
    if shares["a"] > 3 * sizes["a"]:
        over = shares["a"] - 3 * sizes["a"]
        shares = {"a": 3 * sizes["a"], "b": shares["b"] + over * 2 / 3, None: shares[None] + over / 3}
    for s, target in shares.items():
        own = [r for r in rows if r.source == s]
        assert abs(own[0].target - target) < 1e-6
        assert abs(sum(r.taken for r in own) - target) <= 1 and all(r.taken <= 3 * r["size"] for r in own)


def test_odd_rows_in_the_mix(odd):
    assert mixing.mix_sources(odd).count() == 10
    assert mixing.mix_sources(odd.limit(0)).count() == 0
    assert mixing.mixed_documents(odd).columns == [*odd.columns, "taken"]


def test_zip_members_are_found_in_both_directories():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        with z.open("one", "w", force_zip64=True) as f:
            f.write(b"first")
        z.writestr("two", b"second")
    raw = data.getvalue()
    fetch = lambda at, n: raw[at:at + n]
    found = zipfiles.members(fetch, len(raw))
    assert {n: fetch(zipfiles.data_start(fetch, m), m.size) for n, m in found.items()} == {"one": b"first", "two": b"second"}


def test_pages_come_back_from_their_archive(spark):
    pages = [(1, "http://a/", "<p>é"), (2, None, "<p>é"), (3, "http://b/\r\nX: y", None), (4, "u", ""), (None, None, None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in archives.page_archive(table).collect()}
    assert [(rows[i].record_type, rows[i].refers_to, rows[i].payload_bytes) for i in (1, 2, 3, 4)] == [
        ("revisit", 2, 5), ("response", None, 5), ("revisit", 4, 0), ("response", None, 0)]
    assert rows[1].payload_digest == archives.base32_sha1("<p>é".encode())
    assert archives.page_archive(table.limit(0)).count() == 0
