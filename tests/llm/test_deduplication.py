"""Repeat removal, near-copies and fingerprints against brute force on small, odd corpora."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapeflow.llm import fingerprints, near_copies, repeats

#: Texts made up for the test: empty and missing ones, copies, long runs, and ids that are missing or repeated.
ODD = [(5, ""), (1, None), (7, "a" * 250), (3, "a" * 250), (None, "x y z"), (None, "x y z"), (9, "x y z"), (9, "é" * 130)]
SCHEMA = "doc_id long, text string, kept string, n_bytes int"


def brute_force_removal(texts: list[str | None], length: int) -> list[tuple[int, bytes]]:
    """Size and kept bytes of each text, in corpus order."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i : i + length])
        out.append((len(data), bytes(b for i, b in enumerate(data) if i not in gone)))
    return out


@pytest.mark.parametrize("common", [10_000, 2])
def test_repeats_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON_TRIGGER", common)
    rng = random.Random(common)
    source = "".join(rng.choice("ab ") for _ in range(2000))
    rows = []
    for doc_id in range(40):
        cuts = [(a := rng.randrange(1900), a + rng.randrange(250)) for _ in range(rng.randrange(5))]
        rows.append((doc_id, "é".join(source[a:b] for a, b in cuts), "own", 1))
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4)).orderBy("doc_id").collect()
    assert [(r.n_bytes, bytes(r.kept)) for r in found] == brute_force_removal([r[1] for r in rows], 100)


def test_common_passages_do_not_meet_in_one_group(spark, monkeypatch):
    compare = repeats.equal_strings

    def small_groups_only(phrases, length):
        assert max(Counter(phrases).values()) < 100
        return compare(phrases, length)

    monkeypatch.setattr(repeats, "COMMON_TRIGGER", 100)
    monkeypatch.setattr(repeats, "equal_strings", small_groups_only)
    monkeypatch.setattr(repeats, "HELD_STRINGS", 1000, raising=False)
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = word(300)
    rows = [(k, word(120) + passage + word(120), None, None) for k in range(400)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4)).orderBy("doc_id").collect()
    assert [(r.n_bytes, bytes(r.kept)) for r in found] == brute_force_removal([r[1] for r in rows], 100)


def test_repeats_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, None, None) for i, t in ODD], SCHEMA)
    found = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "kept").collect()
    in_order = sorted(ODD, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    expected = [(i, *r) for (i, _), r in zip(in_order, brute_force_removal([t for _, t in in_order], 100), strict=True)]
    assert sorted(map(str, ((r[0], r[1], bytes(r[2])) for r in found))) == sorted(map(str, expected))
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def brute_force_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {key: low if g == high else g for key, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


@pytest.mark.parametrize("block", [2_000, 2])
def test_near_copies_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rng = random.Random(4)
    texts = {}
    for doc_id in range(0, 120, 4):
        words = [rng.choice("red green Blue old new big".split()) + str(rng.randrange(50)) for _ in range(rng.randrange(3, 120))]
        for copy in range(4):
            changed = words.copy()
            for _ in range(copy):
                changed[rng.randrange(len(words))] = "changed"
            texts[doc_id + copy] = " ".join(changed)
    texts |= {200: None, 201: " \n", 202: "two Words", 203: "TWO\twords"}
    rows = [(k, t, "own", 0) for k, t in texts.items()]
    found = near_copies.group_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force_groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_copies_of_repeated_ids(spark):
    found = near_copies.group_near_copies(spark.createDataFrame([(*r, None, None) for r in ODD], SCHEMA)).collect()
    assert len(found) == len(ODD)
    assert [r.kept for r in found if r.text == "x y z"].count(True) == 1
    assert near_copies.group_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketches_estimate_similarity():
    a, b = ([f"w{i}" for i in range(start, start + 1000)] for start in (0, 100))
    a, b = (near_copies.shingles(" ".join(words).encode()) for words in (a, b))
    estimated = near_copies.estimate(near_copies.sketch(a), near_copies.sketch(b))
    assert abs(estimated - 896 / 1096) < 0.12


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 9) for _ in range(200)) for _ in range(12)]
    rows = [(3 * k, text, None, None) for k, text in enumerate([*texts, texts[0], None])]
    found = fingerprints.compare_with_following(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    texts = [row[1] or "" for row in rows]
    assert [r.edited for r in found] == [fingerprints.edited_text(a, b) for a, b in zip(texts, texts[1:] + texts[:1], strict=True)]
    assert found[0].fingerprint == found[12].fingerprint and found[13].fingerprint == b""
    assert all(r.near_edited > r.near_next for r in found[:11])


def test_fingerprints_of_odd_rows(spark):
    docs = spark.createDataFrame([(*r, None, None) for r in ODD], SCHEMA)
    assert fingerprints.compare_with_following(docs).count() == len(ODD)
    assert fingerprints.compare_with_following(docs.limit(0)).count() == 0
    alone = fingerprints.compare_with_following(docs.filter("doc_id = 7")).select(F.col("near_next")).first()
    assert alone.near_next == 1.0
