"""Exact copies, near copies and shared passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from panelkit.llm import exact, near, probminhash, suffixes
from panelkit.llm.shingles import word_hashes


def test_exact_copies_keep_the_largest_id(documents):
    rows = {r.doc_id: r for r in exact.exact_duplicates(documents(["Ab É", "aB É", "ab é", None, "", "z"]), 4).collect()}
    assert [(rows[i].keep_id, rows[i].group_size, rows[i].kept) for i in range(6)] == [
        (1, 2, False), (1, 2, True), (2, 1, True), (4, 2, False), (4, 2, True), (5, 1, True)]
    assert rows[0].text_sha256 == rows[1].text_sha256 != rows[2].text_sha256


def test_a_bucket_chains_texts_that_collide():
    columns = [pa.array([7, 7, 7]), pa.array([b"a", b"b", b"a"]), pa.array(["A", "B", "A"]), pa.array([1, 2, 9]), pa.array([1, 1, 4])]
    found = [r for b in exact._compare([pa.RecordBatch.from_arrays(columns, names=list("ktdlc"))]) for r in b.to_pylist()]
    assert found == [{"text_sha256": "A", "keep_id": 9, "group_size": 5}]


def test_the_directory_splits_overfull_buckets_only():
    assert exact.directory({0: 5, 1: 5, 2: 1, 3: 1}, 2, 4) == [(0, 5), (1, 5), (2, 2)]


def test_sketches_estimate_the_similarity():
    r = np.random.default_rng(1)
    a = r.integers(1 << 40, size=1000).astype(np.uint64)
    b = np.concatenate([a[:900], r.integers(1 << 40, size=100).astype(np.uint64)])
    sketches = probminhash.sketch(np.repeat([0, 1], 1000), np.concatenate([a, b]), np.ones(2000), 2, 4000)
    assert (sketches[0] == sketches[1]).mean() == pytest.approx(900 / 1100, abs=0.03)


def test_near_copies_match_all_pairs(documents, words):
    r, seed = random.Random(3), words(1, 150)
    texts = [" ".join(words(i, 40 + i)) for i in range(10, 40)] + [" ".join(seed)] * 2
    for _ in range(150):  # one large group, some of it linked by way of others only
        copy = list(seed)
        for _ in range(r.choice([1, 1, 2, 3, 5])):
            copy[r.randrange(150)] = f"edit{r.randrange(10**6)}"
        texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    name = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((name[i], name[j]))
                name = [a if n == b else n for n in name]
    found = {r.doc_id: r.class_id for r in near.near_duplicates(documents(texts)).collect()}
    assert sum(found[i] != n for i, n in enumerate(name)) <= 2


def test_copies_of_copies_match_all_pairs(documents):
    r = random.Random(5)
    family = [[r.randrange(10**6) for _ in range(400)]]
    while len(family) < 3000:
        copy = list(r.choice(family))
        for _ in range(r.randint(1, 7)):
            copy[r.randrange(400)] = r.randrange(10**6)
        family.append(copy)
    found = {r.doc_id: r.class_id for r in near.near_duplicates(documents([" ".join(map(str, t)) for t in family])).collect()}
    sets = [{tuple(t[i:i + 5]) for i in range(396)} for t in family]
    apart = ((i, j) for i in range(3000) for j in range(i) if found[i] != found[j])
    assert not any(len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) for i, j in apart)


def test_copies_with_edits_of_their_own_are_compared_a_few_times_each(documents, words, monkeypatch):
    r, seed, compared = random.Random(7), words(3, 150), []
    texts = [" ".join(seed)]
    for _ in range(400):  # made-up edits; most copies are too far from the original, and from each other
        copy = list(seed)
        for _ in range(r.choice([1, 4, 5])):
            copy[r.randrange(150)] = f"edit{r.randrange(10**6)}"
        texts.append(" ".join(copy))
    pairs = near._compared
    monkeypatch.setattr(near, "_compared", lambda spokes, table: compared.append(spokes.count()) or pairs(spokes, table))
    near.near_duplicates(documents(texts)).collect()
    assert 400 <= sum(compared) <= 25 * 400  # all pairs are 200 for each


def test_distant_copies_without_their_original_are_hardly_compared(documents, words, monkeypatch):
    r, seed, copies, compared = random.Random(11), words(4, 400), [], []
    for _ in range(300):  # made-up edits; every copy is too far from every other
        copy = list(seed)
        for at in r.sample(range(400), r.randint(12, 20)):
            copy[at] = f"edit{r.randrange(10**6)}"
        copies.append(copy)
    copies += [c[:-1] + ["end"] for c in copies[:40]]  # but 40 have a near copy of their own
    pairs = near._compared
    monkeypatch.setattr(near, "_compared", lambda spokes, table: compared.append(spokes.count()) or pairs(spokes, table))
    found = {r.doc_id: r.class_id for r in near.near_duplicates(documents([" ".join(c) for c in copies])).collect()}
    sets = [{tuple(c[i:i + 5]) for i in range(396)} for c in copies]
    apart = ((i, j) for i in range(340) for j in range(i) if found[i] != found[j])
    assert not any(len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) for i, j in apart)
    assert sum(compared[1:]) <= 5 * 340  # all pairs are 170 for each


def test_shared_passages_match_all_windows(documents, words):
    passage, texts = words(1, 60), []
    for i in range(30):
        text = words(100 + i, 200)
        texts.append(" ".join(text[:90] + passage + text[90:] if i % 3 == 0 else text))
    texts.append(" ".join(words(500, 10) + passage[:40]))  # too short to count
    found = {r.doc_id: (r.start, r.stop) for r in suffixes.repeated_passages(documents(texts)).collect()}
    assert found == {i: (90, 150) for i in range(0, 30, 3)}


def test_odd_rows(odd):
    assert exact.exact_duplicates(odd).count() == exact.exact_duplicates(odd.limit(0)).count() + 10
    kept = {r.doc_id: r.class_id for r in near.near_duplicates(odd).collect()}
    assert (kept[0], kept[1], kept[6], kept[7], kept[8], kept[None]) == (0, 1, 6, 6, 6, None)
    assert near.near_duplicates(odd.limit(0)).count() == suffixes.repeated_passages(odd.limit(0)).count() == 0
    assert suffixes.repeated_passages(odd).count() == 0
    assert {r.doc_id for r in exact.distinct_documents(odd).collect()} == {2, 3, 4, 5, 8, 1, None}


def test_a_batch_is_split_into_words_a_few_texts_at_a_time(monkeypatch):
    texts = [f"text number {i} of a long batch" for i in range(50)] + [None, "word " * 200]
    batch, taken = pa.record_batch({"id": np.arange(52), "text": texts}), []
    whole = pa.Table.from_batches(near._sketches(5)(iter([batch])))
    monkeypatch.setattr(near, "_BYTES", 300)
    monkeypatch.setattr(near, "word_hashes", lambda part: taken.append(len(part)) or word_hashes(part))
    assert pa.Table.from_batches(near._sketches(5)(iter([batch]))).equals(whole)
    assert sum(taken) == 52 and max(taken) <= 12


def test_large_sets_are_compared_in_pieces():
    same, other = (np.arange(at, at + 100_000, dtype=np.uint32).tobytes() for at in (0, 50_000))
    columns = [pa.array(range(60)), pa.array(range(60, 120)), pa.array([same] * 60), pa.array([same, other] * 30)]
    found = list(near._similar(0.8)(iter([pa.RecordBatch.from_arrays(columns, names=["a", "b", "of_a", "of_b"])])))
    assert [a for b in found for a in b.column(0).to_pylist()] == list(range(0, 60, 2))
    assert max(b.num_rows for b in found) <= 10
