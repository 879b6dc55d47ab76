"""The recurrent network against a plain loop over tokens, and its memory on one very long text."""

from __future__ import annotations

import tracemalloc
from collections import Counter
from math import exp, log10, tanh

import numpy as np
import pytest

from tapeflow.llm import language_model as lm


@pytest.fixture(scope="module")
def vocabulary(spark) -> lm.Vocabulary:
    texts = ["the cat sat on the mat", "a dog and the cat", None, "", "Éa sings, singing songs " * 3, *(f"w{k}ing the" for k in range(60))]
    return lm.learn_vocabulary(spark.createDataFrame([(text,) for text in texts], "text string"))[0]


def softmax(logits: list[float]) -> list[float]:
    shares = [exp(x - max(logits)) for x in logits]
    return [share / sum(shares) for share in shares]


def plain_score(weights: list[np.ndarray], places: list[int]) -> float:
    """log10 probability of the outputs of one text, token by token."""
    table, gates, candidate, output, bias = (w.astype(float) for w in weights)
    h, before, total, size = np.zeros(lm.STATE), lm.END * lm.WIDTH, 0.0, lm.STATE
    for place in places:
        a = table[before]
        zr = [1 / (1 + exp(-x)) for x in a[: 2 * size] + h @ gates]
        z, r = np.array(zr[:size]), np.array(zr[size:])
        n = np.array([tanh(x) for x in a[2 * size :] + (r * h) @ candidate])
        h = (1 - z) * h + z * n
        kind, number = divmod(place, lm.WIDTH)
        total += log10(softmax(list(output[0] @ h + bias[0, :, 0]))[kind])
        total += log10(softmax(list(output[1 + kind] @ h + bias[1 + kind, :, 0]))[number])
        before = place
    return total


def test_scores_equal_a_plain_loop(vocabulary):
    reader = lm.Reader(vocabulary)
    texts = [reader.read(text) for text in ("the cat sat", None, "unseen words singing on the mat " * 40, "a", "the cat sat", "dog " * 100)]
    weights = lm.train(lm.new_weights(vocabulary), texts, reader)
    expected = [plain_score(weights, reader.places(text).tolist()) for text in texts]
    assert lm.output_scores(weights, texts, reader) == pytest.approx(expected, rel=1e-4)
    assert lm.output_scores(weights, texts[::-1], reader)[::-1] == pytest.approx(expected, rel=1e-4)


def test_words_share_one_probability(vocabulary):
    """What the classes' outputs give to all known words and to unknown ones makes one."""
    known, unknown = lm.among_others(vocabulary)
    others = Counter()
    for place, c in zip(vocabulary.places[:-1].tolist(), vocabulary.counts, strict=False):
        if place % lm.WIDTH == 0:
            others[place // lm.WIDTH] += int(c)
    assert others  # one ending has more words than outputs
    for kind in set(range(lm.WIDTH)) - {lm.END}:
        assert vocabulary.outputs[kind, 0] == others[kind]
        assert others[kind] * 10 ** known[kind] + 10 ** unknown[kind] == pytest.approx(1)


def test_every_gradient_points_downhill(vocabulary):
    """Against differences of the loss in single weights, over a window with texts that begin and end in it."""
    reader, rng = lm.Reader(vocabulary), np.random.default_rng(4)
    weights = [w.astype(np.float64) for w in lm.new_weights(vocabulary)]
    y = rng.choice(vocabulary.places, (7, 3))
    x, fresh, real = rng.choice(vocabulary.places, (7, 3)), rng.random((7, 3)) < 0.3, np.arange(7)[:, None] < [7, 7, 4]
    h = rng.normal(0, 0.5, (3, lm.STATE))

    def loss() -> float:
        states, state = [], h
        for t in range(len(x)):
            state = lm.step(weights, weights[0][x[t]], state * ~fresh[t][:, None])[0]
            states.append(state)
        order = np.argsort(y.ravel(), kind="stable")
        total, states = np.zeros(y.size), np.concatenate(states)[order]
        for part, number, right in lm._choices(y.ravel()[order]):
            logits, _, sums = lm._softmax(weights, number, states[part])
            total[part] -= logits[right, np.arange(len(right))] - np.log(sums)
        return float(total[real.ravel()[order]].sum() / real.sum())

    gradients, _ = lm._gradients(weights, x, y, fresh, real, h)
    for w, g in zip(weights, gradients, strict=True):
        for at in [np.unravel_index(np.abs(g).argmax(), g.shape), *zip(*(rng.integers(0, n, 5) for n in g.shape), strict=True)]:
            kept, values = w[at], []
            for change in (1e-4, -1e-4):
                w[at] = kept + change
                values.append(loss())
            w[at] = kept
            assert (values[0] - values[1]) / 2e-4 == pytest.approx(g[at], rel=1e-2, abs=2e-5)
    assert reader.places(np.array([-1, -3], dtype=np.int32)).tolist() == [0, 2 * lm.WIDTH]


def test_memory_does_not_grow_with_the_longest_text_times_all(vocabulary):
    reader, weights = lm.Reader(vocabulary), lm.new_weights(vocabulary)
    texts = [np.zeros(n, dtype=np.int32) for n in (200_000, *[20] * 400)]
    tracemalloc.start()
    try:
        lm.output_scores(weights, texts, reader)
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()


def test_most_frequent_words_are_bounded(spark):
    counts = spark.createDataFrame([(b"a", 5), (b"b", 3), (b"c", 3), (b"d", 1)], "word binary, c long")
    assert lm.most_frequent(counts, 4) == [(b"a", 5), (b"b", 3), (b"c", 3), (b"d", 1)]
    assert lm.most_frequent(counts, 3) == [(b"a", 5), (b"b", 3), (b"c", 3)]
    assert lm.most_frequent(counts, 2) == [(b"a", 5)]
    assert lm.most_frequent(counts.limit(0), 2) == []
