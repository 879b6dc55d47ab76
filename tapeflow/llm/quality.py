"""Document quality from many weak rules instead of a chain of filters that must all pass.

Each rule votes for or against a document or abstains. How far each rule can be trusted is not set by
hand: expectation-maximisation over the votes of all documents estimates it, and a document's votes,
weighted so, give the probability that it is good. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeflow.session import materialize

#: What words are split at: space and the ASCII controls from tab to carriage return.
BREAKS = r"[\x20\x09-\x0D]+"

#: Characters that count as symbols.
SYMBOLS = r"[#*$%&|<>]"

#: Words in a window that counts as repeated when it occurs again.
WINDOW = 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MORE = ("n_lines", "n_distinct_words", "n_capitals", "n_stops")

AGAINST, ABSTAIN, FOR = -1, 0, 1


def _count(text: Column, pattern: str) -> Column:
    """Characters of `text` that match a one-character pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def measure(docs: DataFrame) -> DataFrame:
    """`docs` without `text`, plus counts of its words, lines, symbols and repetitions, all long.

    `n_dup_lines` counts lines with a word that equal an earlier line. `n_repeat_words` counts the
    words that lie in a three-word window found twice or more in the text, its first place included.
    A null text counts as empty; every row is kept. Columns with the counts' names are replaced.
    """
    own = [c for c in docs.columns if c not in {"text", *MEASURES, *_MORE}]
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *own,
        text.alias("_text"),
        F.array_remove(F.split(text, BREAKS), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    # One hash for each window; a text without repeats has as many different ones as windows.
    hashed = split.select(
        "*",
        F.slice(
            F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
            1,
            F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0)),
        ).alias("_windows"),
    )
    # Where some repeat: windows next to an equal one in sorted order, back in text order.
    by_hash = hashed.select(
        "*",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("_sorted"),
    )
    repeated = by_hash.select(
        "*",
        F.sort_array(
            F.transform(
                F.filter(
                    "_sorted",
                    lambda x, k: x["h"].eqNullSafe(F.get("_sorted", k + 1)["h"])
                    | x["h"].eqNullSafe(F.get("_sorted", k - 1)["h"]),
                ),
                lambda x: x["i"],
            )
        ).alias("_at"),
    )
    covered = F.aggregate(
        F.transform("_at", lambda i, k: F.least(F.coalesce(F.get("_at", k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0),
        lambda total, n: total + n,
    )
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.concat_ws("", "_words")),
        "n_symbols": _count(F.col("_text"), SYMBOLS),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("_lines"),
        "n_distinct_words": F.size(F.array_distinct("_words")),
        "n_capitals": _count(F.col("_text"), r"\p{Lu}"),
        "n_stops": _count(F.col("_text"), r"[.?。]"),
    }
    return repeated.select(*own, *(value.cast("long").alias(name) for name, value in counts.items()))


def _vote(share: Column, bad: Column, good: Column) -> Column:
    """A vote from a share of the text; an undefined share, as of an empty text, abstains."""
    return F.when(share.isNull(), ABSTAIN).when(bad, AGAINST).when(good, FOR).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """The rules over the counts of `measure`: -1 against, 1 for, 0 abstains."""
    words, chars = F.nullif(F.col("n_words"), F.lit(0)), F.nullif(F.col("word_chars"), F.lit(0))
    symbols, capitals = F.col("n_symbols") / chars, F.col("n_capitals") / chars
    repeats, same_lines = F.col("n_repeat_words") / words, F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0))
    variety, mean_length, stops = F.col("n_distinct_words") / words, chars / words, F.col("n_stops") / words
    return {
        "few_symbols": _vote(symbols, symbols > 0.1, symbols < 0.02),
        "few_capitals": _vote(capitals, capitals > 0.5, capitals < 0.25),
        "few_repeats": _vote(repeats, repeats > 0.3, repeats < 0.15),
        "few_equal_lines": _vote(same_lines, same_lines > 0.3, (same_lines < 0.1) & (F.col("n_lines") > 3)),
        # Long texts use their words again, so a low share says little about them.
        "varied_words": _vote(variety, (variety < 0.3) & (words < 3000), variety > 0.45),
        "usual_word_length": _vote(mean_length, (mean_length < 2) | (mean_length > 15), mean_length.between(3, 10)),
        "has_sentences": _vote(stops, (stops < 0.005) & (words > 50), stops.between(0.02, 0.5)),
    }


class Kind(NamedTuple):
    """Documents of one kind: their share of all, and each rule's probability of each vote on them."""

    share: float
    likelihood: list[dict[int, float]]


def _weigh(kinds: Sequence[Kind], votes: Sequence[int]) -> list[float]:
    """The probability of each kind given a document's votes."""
    logs = [log(kind.share) + sum(log(p[vote]) for p, vote in zip(kind.likelihood, votes, strict=True)) for kind in kinds]
    weights = [exp(x - max(logs)) for x in logs]
    return [w / sum(weights) for w in weights]


def fit_rule_model(patterns: Sequence[tuple[Sequence[int], int]], iterations: int = 50) -> list[Kind]:
    """Estimate how rules vote on good documents (the first kind) and on each kind of bad ones, without labels.

    Documents are bad in different ways, which other rules don't see. So there is one kind of bad
    document for each rule, at first those that it is the first to vote against. A rule that also
    speaks against many documents that all others like loses its weight as the estimates settle.
    Counts are smoothed by one, so that no vote is ever proof.
    """
    if not patterns:
        return []
    n_rules = len(patterns[0][0])
    believed = []
    for votes, _ in patterns:
        first = votes.index(AGAINST) + 1 if AGAINST in votes else 0
        believed.append([0.9 if kind == first else 0.1 / n_rules for kind in range(n_rules + 1)])
    for _ in range(iterations):
        kinds = []
        for kind in range(n_rules + 1):
            mass = [n * p[kind] for (_, n), p in zip(patterns, believed, strict=True)]
            likelihood = []
            for rule in range(n_rules):
                seen = dict.fromkeys((AGAINST, ABSTAIN, FOR), 1.0)
                for (votes, _), m in zip(patterns, mass, strict=True):
                    seen[votes[rule]] += m
                likelihood.append({vote: m / sum(seen.values()) for vote, m in seen.items()})
            kinds.append(Kind((sum(mass) + 1) / (sum(n for _, n in patterns) + n_rules + 1), likelihood))
        believed = [_weigh(kinds, votes) for votes, _ in patterns]
    return kinds


def _probability_good(kinds: Sequence[Kind], votes: Sequence[Column]) -> Column:
    """The first kind's probability as a column: one over the sum of all kinds' odds against it."""
    good, *others = kinds
    odds = F.lit(1.0)
    for kind in others:
        logs = F.lit(log(kind.share / good.share))
        for vote, own, of_good in zip(votes, kind.likelihood, good.likelihood, strict=True):
            against, abstain, favour = (log(own[v] / of_good[v]) for v in (AGAINST, ABSTAIN, FOR))
            logs += F.when(vote == AGAINST, against).when(vote == FOR, favour).otherwise(abstain)
        odds += F.exp(logs)
    return 1 / odds


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, threshold: float = 0.5) -> DataFrame:
    """`docs` without `text`, plus the counts of `measure`, `base_failed`, `quality` and `kept`.

    `base_failed` marks documents under `min_words` or with more than `max_repeated` of their words in
    repeated windows. `quality` is the probability that a document is good by the votes of all rules,
    and `kept` says that it reaches `threshold` and the base didn't fail. Null and empty texts fail the
    base. Every row is kept, and equal texts get equal results. The driver sees the number of documents
    for each pattern of votes, at most three to the power of the number of rules.
    """
    measured = measure(docs.drop("base_failed", "quality", "kept"))
    votes = rule_votes()
    measured = materialize(measured.withColumns({f"_{name}": vote for name, vote in votes.items()}))
    names = [f"_{name}" for name in votes]
    counted = measured.groupBy(*names).count().collect()
    kinds = fit_rule_model(sorted((tuple(row)[:-1], row["count"]) for row in counted))
    quality = _probability_good(kinds, [F.col(name) for name in names]) if kinds else F.lit(None).cast("double")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("quality", quality)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
        .drop(*_MORE, *names)
    )
