"""Encoding, packing, page text, personal data, quality, toxicity and language model on small made-up texts."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tapeflow.llm import bpe, html_text, language_model, licenses, near_copies, packing, personal_data, quality, repeats, toxicity

SCHEMA = "doc_id long, text string, ids string, score string"
TEXTS = ["", None, "It's  a\n\n test ", "x" * 3000, " " * 30_001 + "end", "ñandú 123 !!", "same", "same", " \x1c \t."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k if k < 7 else None, text, "own", "own") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_round_trip(docs):
    for row in bpe.encode_documents(docs, tokenizer("byte_bpe_50k.tiktoken")).collect():
        assert bytes(row.decoded) == (row.text or "").encode()
        assert row.n_tokens * 4 == len(row.ids)


def test_long_texts_encode_as_a_whole():
    codec, rng = bpe.Codec(bpe._read(tokenizer("byte_bpe_50k.tiktoken"))), random.Random(1)
    for _ in range(500):
        text = "".join(rng.choice(["a", "B", " ", "  ", "\n", "1", "'s", "!", "\x1c", " ", "é"]) for _ in range(80))
        parts = [part for _, part in bpe.safe_parts(text, rng.randrange(1, 30))]
        assert [i for part in parts for i in codec.split.encode_ordinary(part)] == codec.split.encode_ordinary(text)


def test_ids_are_those_of_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    other.encode_special_tokens = True
    codec = bpe.Codec(bpe._read(tokenizer("byte_bpe_50k.tiktoken")))
    for text in [*filter(None, TEXTS), "<|endoftext|> l'été, 'tis 東京\u3000Ωμέγα ½ ²"]:
        assert memoryview(codec.encode(text)).cast("I").tolist() == other.encode(text, add_special_tokens=False).ids


def test_packing_places_every_piece(docs):
    pieces = packing.cut_documents(docs, tokenizer("byte_bpe_50k.tiktoken"), end_id=2, capacity=64)
    placed = packing.pack(pieces, 64).orderBy("sequence_id", "offset").collect()
    assert sum(row.piece == 0 for row in placed) == len(TEXTS)
    at = Counter()
    for row in placed:
        assert row.offset == at[row.sequence_id] and len(row.ids) == 4 * row.length
        at[row.sequence_id] += row.length
    assert max(at.values()) <= 64
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_corpus_sequences_hold_the_token_ids(spark, docs):
    codec = bpe.Codec(bpe._read(tokenizer("byte_bpe_50k.tiktoken")))
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "piece").collect()
    assert all(len(row.ids) == 4 * row.length for row in pieces)
    for doc_id, text in enumerate(TEXTS[:7]):
        ids = b"".join(row.ids for row in pieces if row.doc_id == doc_id)
        assert memoryview(ids).cast("I").tolist() == [*memoryview(codec.encode(text)).cast("I"), 2]


def test_packing_plan_is_close_to_the_bound():
    rng = random.Random(3)
    counts = Counter(rng.randrange(1, 1025) for _ in range(20_000))
    runs = packing.plan_sequences(dict(counts), 1024)
    placed = Counter()
    for n, lengths in runs:
        assert sum(lengths) <= 1024
        for length in lengths:
            placed[length] += n
    assert placed == counts
    assert sum(n for n, _ in runs) < 1.02 * sum(k * n for k, n in counts.items()) / 1024


def test_main_text_leaves_page_furniture(spark):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on this page.</div>
    <article><h1>News &amp; more</h1><p>First long paragraph of the<br>article, with <b>bold</b> words.<p>Short.</article>
    <aside>Read on</aside><section id="comments"><p>I liked this article a lot, thank you!</p></section><footer>Imprint"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "plain &lt; text")], "page_id long, html string")
    texts = {row.page_id: row.text for row in html_text.extract_main_text(pages).collect()}
    expected = "News & more\nFirst long paragraph of the article, with bold words.\nShort."
    assert texts == {1: expected, 2: "", 3: "", 4: "plain < text"}


def test_main_text_without_article_keeps_short_blocks_between_long_ones():
    long = [f"Paragraph {k} has many words, so that it stands out from all menus and short lines of the page." for k in range(4)]
    menu = "<div class='menu'><a href='/'>Home</a></div><div><a href='/a'>A</a> <a href='/b'>B</a></div>"
    blocks = f"<div>{long[0]}</div><div><b>In</b> <i>short</i></div><div><div>Two</div><div>Three</div></div><div>{long[1]}</div>"
    table = f"<table><tr><td>{long[2]}<td>1<td>2<tr><td>{long[3]}</table>"
    assert html_text.main_text(f"<body>{menu}<div>{blocks}</div></body>") == "\n".join([long[0], "In short", "Two", "Three", long[1]])
    assert html_text.main_text(f"<body>{menu}<div>{table}</div></body>") == "\n".join([long[2], "1", "2", long[3]])


LONG = [f"Paragraph {k} has many words, so that it stands out from all menus and short lines of the page." for k in range(3)]
BODY = "".join(f"<p>{text}</p>" for text in LONG)
MENU = "<div class='menu'><a href='/'>Home</a></div><ul><li><a href='/a'>One</a></li><li><a href='/b'>Two</a></li></ul>"

#: Made-up pages, and the blocks besides the long ones that belong to their main text: before them and after them.
LAYOUTS = [
    (f"<div class='content has-sidebar'>{BODY}</div><div class='sidebar'><p>Read more of this.</p></div>", [], []),
    (f"<div class='single no-comments'>{BODY}</div>", [], []),
    (f"<div id='page' class='with-banner'><div class='banner'>Buy this.</div>{BODY}</div>", [], []),
    (f"<h1>Title</h1><div>{BODY}</div>", ["Title"], []),
    (f"<div><h1>Title</h1></div><div>{BODY}</div><div>The end.</div><div><a href='/next'>Next page</a></div>", ["Title"], ["The end."]),
    (f"<div class='widget'><h2>Head</h2>{BODY}</div><p>Imprint</p>", ["Head"], ["Imprint"]),
    (f"<div class='social-wrapper'><article><h1>Title</h1>{BODY}</article></div><p>Not part of it.</p>", ["Title"], []),
    (f"<main class='related'>{BODY}<p>Bye.</p></main><div id='comments'><article><p>{LONG[0]} I agree.</p></article></div>", [], ["Bye."]),
    (f"<article>{BODY}</article><div class='comment-list'><article class='comment'>{LONG[1]} Me too.</article></div>", [], []),
    (f"<table><tr><td><a href='/'>Home</a></td><td><h3>Head</h3>{BODY}</td></tr></table><footer>Imprint</footer>", ["Head"], []),
]


@pytest.mark.parametrize("page, before, after", LAYOUTS)
def test_main_text_of_layouts(page, before, after):
    assert html_text.main_text(f"<html><body>{MENU}{page}</body></html>").split("\n") == [*before, *LONG, *after]


def test_personal_data_by_form_and_context(spark):
    # Made-up addresses and numbers.
    odd = ["+1 (555) 010-0199 é 4111 1111 1111 1111", "a@b.c_d@e.f 1.2.3.4.5.6.7.8 256.1.1.1", "9" * 30_000, "1 " * 20_000, None]
    seeds = [(100 + k, f"please mail user{k}@site.example now", None, None) for k in range(40)]
    rows = [(k, text, None, None) for k, text in enumerate(odd)] + seeds + [(200, "mail user7(at)site.example or order 66x123", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {row.doc_id: row for row in personal_data.find_personal_data(docs).collect()}
    spans = {k: [tuple(s) for s in found[k].base] for k in range(5)}
    assert spans == {0: [(2, 20, 39), (3, 0, 17)], 1: [(0, 0, 5), (0, 5, 11), (1, 12, 19), (1, 20, 27)], 2: [], 3: [], 4: []}
    assert found[200].base == [] and [tuple(s) for s in found[200].spans] == [(0, 5, 26)]
    clean = personal_data.redact_documents(docs.filter("doc_id in (0, 4)")).orderBy("doc_id").collect()
    assert [row.text for row in clean] == ["<phone> é <card>", None]


def test_redaction_takes_linear_time(spark):
    # Made-up addresses. Copying the text for every find would take minutes.
    docs = spark.createDataFrame([(1, " ".join(f"é u{k}@site.example" for k in range(60_000)))], "doc_id long, text string")
    start = time.monotonic()
    assert personal_data.redact_documents(docs).first().text == " ".join(["é <email>"] * 60_000)
    assert time.monotonic() - start < 40


def test_secrets_and_contexts_spread_from_seeds(spark):
    """Made-up keys and numbers: those behind `password=` teach their shape, and known phone numbers the words around others."""
    rng = random.Random(12)
    digits = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n - 1)) + "7"
    rows = [(k, f"so password={digits(18)} is old") for k in range(400)]
    rows += [(1000 + k, f"call Ann at +1 555 010 {1000 + k} today") for k in range(60)]
    rows += [(2000 + k, f"see {digits(18)} there") for k in range(3)] + [(3000, "call Ann at 0555-017 712 today"), (3001, "call 123456 times, page 1234567")]
    found = {row.doc_id: [tuple(s) for s in row.spans] for row in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    secret, phone = personal_data.KINDS.index("secret"), personal_data.KINDS.index("phone")
    assert {str(found[k]) for k in range(400)} == {str([(secret, 12, 30)])}
    assert {str(found[1000 + k]) for k in range(60)} == {str([(phone, 12, 27)])}
    assert [found[2000 + k] for k in range(3)] == [[(secret, 4, 22)]] * 3
    assert [span[0] for span in found[3000]] == [phone] and found[3001] == []
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_operators_keep_columns_of_any_name(spark):
    names = ["key", "_key", "own", "packed", "repeats", "cuts", "kind", "component", "low", "hits", *toxicity.VOTERS, "score"]
    rows = [(k, "some words that no other text has " * k, *range(len(names))) for k in range(4)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {', '.join(f'`{name}` int' for name in names)}")
    labelled = spark.createDataFrame([("a b", 1), ("c d", 0)], "text string, toxic int")
    for result in (
        near_copies.group_near_copies(docs), repeats.remove_repeats(docs), personal_data.redact_documents(docs), toxicity.without_toxic(docs, labelled),
        licenses.scan_licenses(docs.drop("score")),
    ):
        kept = [name for name in names if name in result.columns and name != "score"]
        assert len(kept) == len(names) - 1
        assert {tuple(row) for row in result.select(*kept).collect()} == {tuple(range(len(names) - 1))} and result.count() == 4


def test_redaction_of_repeated_ids_over_several_partitions(spark):
    # Made-up addresses. Enough rows that the borders between partitions come from a sample.
    rows = [(k // 2, f"{'x' * (k % 50)} user{k}@site.example {k}", None, None) for k in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(8)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        clean = personal_data.redact_documents(docs).select("doc_id", "text").collect()
    finally:
        spark.conf.unset(coalesce)
    assert Counter(map(tuple, clean)) == Counter((k // 2, f"{'x' * (k % 50)} <email> {k}") for k in range(20_000))


def test_quality_counts_match_python(spark):
    rng = random.Random(5)
    texts = ["\n".join(" ".join(rng.choice("a b c dd e# f g h i j k".split()) for _ in range(rng.randrange(9))) for _ in range(40)) for _ in range(30)]
    rows = [(k, text, None, None) for k, text in enumerate([*texts, None, "", " \n "])]
    for row in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect():
        text = rows[row.doc_id][1] or ""
        words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        expected = (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[name] for name in quality.MEASURES) == expected
        assert not (row.base_failed and row.kept)


def test_toxicity_finds_held_out_documents(spark):
    rng = random.Random(8)
    neutral, insults = [f"word{c}" for c in "abcdefghijklmnopq"], ["blockhead", "dimwitted", "nitwitty"]  # mild, for the test
    rows = []
    for k in range(600):
        toxic = k % 8 == 0
        words = rng.choices(neutral, k=30) + (rng.choices(insults, k=2) if toxic else [])
        rng.shuffle(words)
        rows.append((k, " ".join(words), int(toxic)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table.drop("toxic"), table.filter("doc_id % 3 != 0"))
    score = {row.doc_id: row.score for row in scored.collect()}
    assert all((score[k] >= 0.3) == bool(toxic) for k, _, toxic in rows)
    assert score[900] == score[901] < 0.3
    kept = toxicity.without_toxic(table.withColumn("score", F.lit("own")), table)
    assert kept.columns == [*table.columns, "score"] and kept.count() == 527


def test_language_model_beats_word_counts(spark):
    rng = random.Random(9)
    rows = []
    for k in range(240):
        ending = rng.choice(["ing", "ung", "ent"])
        rows.append((k, " ".join(rng.choice("bcdfgklm") + rng.choice("aeiou") + ending for _ in range(60)), None, None))
    rows += [(900, None, None, None), (901, "Unseen", None, None)]
    scored = language_model.score_documents(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 4 != 0).collect()
    seen = Counter(w for k, t, *_ in rows if k % 4 for w in [*(t or "").lower().split(), None])
    for row in scored:
        words = [*(dict((k, t) for k, t, *_ in rows)[row.doc_id] or "").lower().split(), None]
        assert row.base_score == pytest.approx(sum(log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in words))
        assert (row.n_tokens, row.n_known) == (len(words), sum(w in seen for w in words))
    held_out = [row for row in scored if row.doc_id % 4 == 0 and row.doc_id < 240]
    assert sum(row.score for row in held_out) > 0.9 * sum(row.base_score for row in held_out)
    assert not re.search("nan|inf", str([row.score for row in scored]))
