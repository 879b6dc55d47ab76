"""Ranked search, license scans and clustering against SQL and brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pandas as pd
import pytest

from tapeflow.llm import centroids, licenses, queries, ranked_search
from tapeflow.reference_sql import reference_sql

from conftest import DATA_ROOT, assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranked_documents_match_sql(spark, folder):
    data_dir = str(DATA_ROOT / folder)
    assert_same_rows(queries.ranked_documents(spark, data_dir), data_dir, reference_sql("ranked_documents"))


def brute_force_ranks(docs: dict[int, str | None], items: dict[int, str | None], k: int) -> list[tuple]:
    terms = lambda text: [t.lower() for t in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")]
    counts = {doc: Counter(terms(text)) for doc, text in docs.items() if terms(text)}
    n_docs, n_all = len(counts), sum(c.total() for c in counts.values())
    found = []
    for item, text in items.items():
        scores = []
        for doc, count in counts.items():
            m = 10 + 90 * count.total() * n_docs // n_all
            weight = lambda term: floor(1000 * log((2 * n_docs + 2) / (2 * sum(term in c for c in counts.values()) + 1)))
            score = sum(weight(t) * (10**9 * count[t] // (1000 * count[t] + 8 * m)) for t in set(terms(text)) if count[t])
            scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score]
    return found


def test_blocks_and_segments_change_no_rank(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    monkeypatch.setattr(ranked_search, "SEGMENT_DOCS", 70)
    monkeypatch.setattr(ranked_search, "PIECE", 5)
    monkeypatch.setattr(ranked_search, "TERMS_AT_A_TIME", 20)
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)]
    docs = {k: " ".join(rng.choices(words, k=rng.randrange(1, 30))) for k in range(300)}
    docs |= {300: None, 301: "", 302: "-- !", 303: docs[7], 304: "w1 " * 400}
    items = {k: " ".join(rng.choices(words, k=8)) for k in range(9)} | {9: None, 10: "nowhere", 11: "w1"}
    frame = spark.createDataFrame([(k, t, 1) for k, t in docs.items()], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(list(items.items()), "item_id int, text string")
    found = ranked_search.rank_documents(frame, asked, k=5).orderBy("item_id", "rank").collect()
    assert [tuple(row) for row in found] == brute_force_ranks(docs, items, 5)
    assert ranked_search.rank_documents(frame.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(frame, asked.limit(0)).count() == 0


def test_search_skips_blocks(monkeypatch):
    """Blocks of a frequent term are not decompressed once better documents are known."""
    found, read = [], ranked_search.Segment.postings
    monkeypatch.setattr(ranked_search.Segment, "postings", lambda self, blocks: found.extend(blocks) or read(self, blocks))
    texts = [f"common x{k}" + " rare" * (k % 500 == 0) for k in range(20_000)]
    row = next(ranked_search._segments(len(texts), 2 * len(texts))(iter([pd.DataFrame({"_key": range(len(texts)), "text": texts})])))
    segment = ranked_search.Segment(row.to_dict("records")[0])
    best = segment.search({"common": 1, "rare": 3000}, [], 5)
    assert [-key for _, key in best] == [0, 500, 1000, 1500, 2000]
    assert len(found) < 0.5 * (segment.blocks[segment.number["common"] + 1] - segment.blocks[segment.number["common"]])


#: Texts made up for the test.
NOTICES = [
    "Under the MIT license. Under-the\nMIT  LICENSE, cc-by-nc", None, "", " ..", "under the mit licenses apache license versions 2",
    "GNU Lesser General Public License, version 3", "SPDX-License-Identifier: Apache-2.0", "plain text", "é under the mit license é",
    "released under the terms of the Mozilla Public License 2.0", "Apache License, Version 2.0. " * 20_000,
]


def test_license_phrases_match_brute_force(spark):
    docs = spark.createDataFrame([(k, text, "own", 5) for k, text in enumerate(NOTICES)], "doc_id long, text string, labels string, key int")
    found = licenses.scan_licenses(docs).orderBy("doc_id").collect()
    for row, text in zip(found, NOTICES, strict=True):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        places = [
            (k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
            if words[k] == phrase.split()[0] and words[k : k + len(phrase.split())] == phrase.split()
        ]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), sorted({label for _, label in places}))
        assert (row.first_word, row.last_word) == (min(places)[0] if places else None, max(places)[0] if places else None)
        assert set(row.base_labels) <= set(row.labels) and row.key == 5
    assert [row.labels for row in found[5:8]] == [["lgpl-3"], ["apache-2"], []]
    assert found[9].labels == ["mpl-2"]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_license_rules_have_their_keyword():
    rules = licenses.rules()
    assert len(rules) > 300
    for rule in rules:
        assert re.compile(rule["pattern"])
        if re.fullmatch(r"[a-z0-9 ]+", rule["keyword"]) and rule["priority"] == 0:
            assert re.search(rule["pattern"], rule["keyword"])


def brute_force_clusters(rows: list[tuple], k: int, rounds: int) -> list[tuple]:
    kept = [(i, [floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    ids, values = [i for i, _ in kept], np.array([v for _, v in kept])
    first = sorted(range(len(ids)), key=lambda n: hashlib.sha256(f"2:{ids[n]}".encode()).hexdigest())[:k]
    centers = values[first].copy()
    nearest = lambda: ((values[:, None] - centers) ** 2).sum(axis=2)
    for _ in range(rounds):
        cluster = nearest().argmin(axis=1)
        for c in set(cluster.tolist()):
            centers[c] = values[cluster == c].sum(axis=0) // (cluster == c).sum()
    cluster, distance = nearest().argmin(axis=1), nearest().min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers.tolist()]
    return sorted((i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), digest[c]) for i, c, d in zip(ids, cluster, distance, strict=True))


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(6, 64)) * 3
    rows = [(i, (centers[i % 6] + rng.normal(size=64) * 0.05).tolist()) for i in range(900)]
    rows += [(i, rows[3][1]) for i in range(900, 1300)]  # a hot vector
    rows += [(2000, None), (2001, [1.0] * 63), (2002, [None] + [1.0] * 63), (2003, [float("nan")] * 64), (2004, [float("inf")] * 64), (2005, [])]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, cluster int").repartition(4)
    assert sorted(map(tuple, centroids.cluster_vectors(frame, k=12).collect())) == brute_force_clusters(rows, 12, 5)
    assert centroids.cluster_vectors(frame.limit(0)).count() == 0
    assert centroids.cluster_vectors(frame.limit(3), k=12).count() == 3


def test_boxes_leave_few_candidates():
    rng = np.random.default_rng(4)
    centers = rng.integers(-1000, 1000, size=(40, 64))
    block = centers[7] + rng.integers(-20, 20, size=(200, 64))
    possible = centroids.candidates(block.min(axis=0), block.max(axis=0), centers)
    assert possible.tolist() == [7]
    assert centroids.squared_distances(block * 2**14, centers * 2**14).min() > 0


def test_curve_visits_neighbours_in_turn():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    places = centroids.curve_places(cells, bits=3)
    walk = cells[sorted(range(len(cells)), key=places.__getitem__)]
    assert len(set(places)) == len(cells) and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
