"""Toxicity of documents by weak supervision.

Labelled documents only tell which words and word stems insult. Lexicons of those, and patterns such
as shouting, then vote on every document. A generative model of the votes estimates, over the whole
corpus, how accurate each voter is and which voters merely repeat each other; its posterior is the
label that a linear classifier learns, and that classifier gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeflow.session import materialize

WORD = re.compile(r"[^\W\d_]+")

#: Lengths of the word beginnings that count as stems.
STEMS = (4, 5, 6)

#: At most about this many labelled documents are read for the lexicons.
MAX_LABELLED = 30_000

#: At most this many terms make up the lexicons.
MAX_TERMS = 5_000

#: How surprising a term's share of toxic documents must be (log-likelihood ratio; 20 is one term in 100,000).
MIN_SURPRISE = 20.0

#: Lexicons: whole words, stems, and stems that several words of a text share; each once for terms
#: that nearly only toxic documents have, and once for the other telling ones.
LEXICONS = [(kind, sure) for kind in ("word", "stem", "family") for sure in (True, False)]
VOTERS = [*(f"{kind}_{'sure' if sure else 'likely'}" for kind, sure in LEXICONS), "shouting", "exclaiming", "addressing"]


def terms_of(text: str | None) -> set[str]:
    """The words of a text in lower case, their stems as `stem*`, and stems of two different words or more as `stem**`."""
    words = set(WORD.findall((text or "").lower()))
    terms = set(words)
    for n in STEMS:
        stems = [w[:n] for w in words if len(w) > n]
        once = set()
        terms.update(stem + "**" for stem in stems if stem in once or once.add(stem))
        terms.update(stem + "*" for stem in once)
    return terms


def _lexicon_of(term: str, sure: bool) -> int:
    return LEXICONS.index((("word", "stem", "family")[term.count("*")], sure))


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            seen.update((term, int(toxic)) for term in terms_of(text))
    yield pd.DataFrame([(term, toxic, n) for (term, toxic), n in seen.items()], columns=["term", "toxic", "n"])


def learn_lexicon(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> dict[str, int]:
    """Terms that mark toxic documents, with the index of their lexicon.

    `labelled` has `text` and `toxic` (0 or 1; rows without a label are left out). From more than
    `max_labelled` rows a part of about that size is read, chosen by hash of the text.
    """
    labelled = labelled.filter(F.col("toxic").isin(0, 1)).select("text", "toxic")
    size = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return {}
    share = min(1.0, max_labelled / sum(size.values()))
    part = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else labelled
    base = F.lit(size[1] / sum(size.values()))
    n1, n0 = F.col("n1"), F.col("n0")
    precise = n1 / (n1 + n0)
    surprise = 2 * (n1 * F.log(precise / base) + F.when(n0 > 0, n0 * F.log((1 - precise) / (1 - base))).otherwise(0))
    found = (
        part.mapInPandas(_term_counts, "term string, toxic int, n long")
        .groupBy("term")
        .agg(F.sum(F.col("toxic") * F.col("n")).alias("n1"), F.sum((1 - F.col("toxic")) * F.col("n")).alias("n0"))
        .filter((n1 > 0) & (precise > 0.5) & (surprise >= MIN_SURPRISE))
        .select("term", (precise >= 0.9).alias("strong"))
        .orderBy(surprise.desc(), "term")
        .limit(MAX_TERMS)
        .collect()
    )
    return {term: _lexicon_of(term, strong) for term, strong in found}


def vote(docs: DataFrame, lexicon: dict[str, int]) -> DataFrame:
    """The columns of `docs` in a struct `own`, and one column for each voter: 0, or 1 to 3 by how much it finds."""
    own = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # at most MAX_TERMS entries

    @F.pandas_udf("array<int>")
    def votes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value.keys()
        for texts in batches:
            rows = []
            for text in texts:
                text = text or ""
                hits = Counter(shared.value[term] for term in terms_of(text) & known)
                rows.append([
                    *(min(hits[k], 3) for k in range(len(LEXICONS))),
                    int(text.isupper()),
                    min(text.count("!") * 50 // (len(text) + 1), 3),
                    int(" you " in text),
                ])
            yield pd.Series(rows)

    voted = docs.select(own.alias("own"), votes("text").alias("votes"))
    return voted.select("own", *(F.col("votes")[k].alias(name) for k, name in enumerate(VOTERS)))


def label_model(votes: np.ndarray, n: np.ndarray, iterations: int = 30) -> np.ndarray:
    """The probability that documents with each pattern of votes are toxic.

    `votes` has a row for each pattern and `n` its number of documents. Expectation-maximisation
    estimates how often each voter speaks up on toxic and on other documents. Voters that agree more
    than their accuracy explains share one voice: each one's weight is divided by its correlation
    with all, measured within the two classes.
    """
    fired = (votes > 0).astype(float)
    sure = fired[:, [k for k, (_, strong) in enumerate(LEXICONS) if strong]].any(axis=1)
    likely = fired[:, : len(LEXICONS)].sum(axis=1) > 1
    toxic = np.where(sure, 0.95, np.where(likely, 0.5, 0.02))
    for _ in range(iterations):
        logits = np.full(len(n), np.log((n @ toxic + 0.1) / (n @ (1 - toxic) + 0.1)))
        rates, spread = [], np.zeros((fired.shape[1],) * 2)
        for mass in (n * (1 - toxic), n * toxic):
            rate = (mass @ fired + 0.1) / (mass.sum() + 0.2)
            rates.append(rate)
            spread += ((fired - rate) * mass[:, None]).T @ (fired - rate)
        deviation = np.sqrt(np.diag(spread)) + 1e-9
        voices = np.clip(spread / np.outer(deviation, deviation), 0, 1)
        np.fill_diagonal(voices, 1)
        weight = 1 / voices.sum(axis=1)
        clean, bad = rates
        logits += (fired * np.log(bad / clean) + (1 - fired) * np.log((1 - bad) / (1 - clean))) @ weight
        toxic = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
    return toxic


def fit_linear(x: np.ndarray, target: np.ndarray, n: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the intercept last; Newton's method with a small penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    penalty = 1e-2 * np.eye(len(weights))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (n * (target - p)) - penalty @ weights
        step = np.linalg.solve((x * (n * p * (1 - p) + 1e-6)[:, None]).T @ x + penalty, gradient)
        weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return weights


def _features(votes: list[Column]) -> list[Column]:
    return votes + [(v > 0).cast("int") for v in votes[: len(LEXICONS)]]


def fit_classifier(voted: DataFrame) -> list[float]:
    """Weights of the linear classifier, learned from the label model's posterior over all documents' votes."""
    patterns = voted.groupBy(*VOTERS).count().orderBy(*VOTERS).collect()  # few: votes are 0 to 3 and mostly 0
    if not patterns:
        return []
    rows = np.array([tuple(row) for row in patterns], dtype=float)
    votes, n = rows[:, :-1], rows[:, -1]
    return fit_linear(np.column_stack([votes, votes[:, : len(LEXICONS)] > 0]), label_model(votes, n), n).tolist()


def _with_score(voted: DataFrame, weights: list[float]) -> DataFrame:
    features = _features([F.col(v) for v in VOTERS])
    logit = sum((w * x for w, x in zip(weights, features, strict=False)), F.lit(weights[-1] if weights else -30.0))
    return voted.withColumn("score", 1 / (1 + F.exp(-logit))).drop(*VOTERS)


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """`docs` without `text`, plus the probability `score` that the text is toxic.

    `labelled` has `text` and `toxic`; only its texts and labels are used, and of a document only its
    text. Every row is kept; a null or empty text gets the score of a text in which nobody finds
    anything, and equal texts get equal scores. Without labels of both kinds there is no lexicon, and only
    patterns speak. An existing `score` column is replaced.
    """
    kept = [F.col(f"own.`{name}`") for name in docs.columns if name not in ("text", "score")]
    voted = materialize(vote(docs, learn_lexicon(labelled)).select(F.struct(*kept).alias("own"), *VOTERS))
    return _with_score(voted, fit_classifier(voted)).select("own.*", "score")


def without_toxic(docs: DataFrame, labelled: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of `docs` whose toxicity, as in `score_toxicity`, is under `threshold`; their columns stay as they are."""
    voted = vote(docs, learn_lexicon(labelled))
    return _with_score(voted, fit_classifier(voted)).filter(F.col("score") < threshold).select("own.*")
