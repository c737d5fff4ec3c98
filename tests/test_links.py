"""Salary rows linked to players, on made-up names."""

from __future__ import annotations

import random

from panelkit.plans.links import link_salaries, near_names

LISTING = "year int, page_no int, row_no int, name string, name_raw string, salary long"


def distance_one(a: str, b: str) -> bool:
    """Whether one insertion, deletion or replacement turns a into b."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def test_near_names_match_all_pairs(spark):
    r = random.Random(2)
    names = ["".join(r.choice("abñ😀") for _ in range(r.randint(0, 5))) for _ in range(160)]
    left, right = ([(i % 2, n) for i, n in enumerate(part)] for part in (names[:80], names[80:]))
    found = near_names(*(spark.createDataFrame(rows, "year int, name_key string") for rows in (left, right)), "year")
    expected = {(y, a, b) for y, a in left for z, b in right if y == z and distance_one(a, b)}
    assert set(map(tuple, found.collect())) == expected and found.count() == len(expected)


def test_namesakes_are_told_apart_and_misspelt_names_found(spark):
    players = [("ann1", "Ann Oak", ["PG"]), ("ann2", "Ann Oak", ["C", "PF"]), ("bob", "Bob Elm", ["SF"]),
               ("cy1", "Cy Ash", ["SG"]), ("cy2", "Cy Ash", ["SG", "PG"]), ("dan", "Dan Fir", ["C"]), ("eve", "Eve Yew", ["C"])]
    stints = spark.createDataFrame([(s, 2015, n, p) for s, n, p in players] + [("bob", 2015, "Bobby Elm", ["PF"])],
                                   "slug string, year int, name string, positions array<string>")
    listed = ["Ann Oak, G", "Ann Oak, F", "Ann Oak, SF", "Ann Oak", "Bob Elm, PG", "Boby Elm, C", "Cy Ash, SG", "Dan Fjr, C",
              "Eve Yew, C", "Eve Yow, C", "Who, C"]
    salaries = spark.createDataFrame(
        [(2015, 1, i, n.split(",")[0], n, i) for i, n in enumerate(listed)] + [(2015, 1, 99, None, None, 1), (2016, 1, 0, "Dan Fir", "Dan Fir, C", 1)],
        LISTING)
    found = {(r.year, r.row_no): (r.slug, r.link) for r in link_salaries(salaries, stints).collect()}
    assert found == {
        (2015, 0): ("ann1", "exact"), (2015, 1): ("ann2", "exact"), (2015, 2): (None, "ambiguous"), (2015, 3): (None, "ambiguous"),
        (2015, 4): ("bob", "exact"),
        (2015, 5): (None, "none"),  # that player is listed already, under another name
        (2015, 6): (None, "ambiguous"), (2015, 7): ("dan", "near"), (2015, 8): ("eve", "exact"), (2015, 9): (None, "none"),
        (2015, 10): (None, "none"), (2016, 0): (None, "none")}
