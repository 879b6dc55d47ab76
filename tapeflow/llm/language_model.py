"""Log-likelihood of whole documents under a gated recurrent language model.

The output softmax is factored by classes, which are word endings: from everything before it, the network predicts
the next word's class, and then the word among the most frequent ones of that class or that it is another one. Counts
over the whole training corpus divide what is left for the others. So the network stays small however many words there
are. Every task trains it on its share of the documents with truncated backpropagation, and the weights are averaged.
Scoring reads texts in windows and carries the state from a document's first word to its last.

Words too rare for a table that every task can hold get their counts by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log10
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeflow.llm.ordered import KEY, with_key
from tapeflow.session import materialize

#: Frequent words whose counts every task holds, and different words that a task counts before it hands them on.
TABLE_WORDS, COUNTED_WORDS = 65_536, 200_000

#: Outputs of each softmax: classes (0 for rare endings, 1 for the end of a text, then one for each frequent ending),
#: and within a class its words (0 for all others, then one for each frequent word).
WIDTH, END = 32, 1

#: Size of the network's state, steps of a window, and texts read side by side at most.
STATE, STEPS, LANES = 16, 16, 512


class Vocabulary(NamedTuple):
    """What the tasks need to know of the training corpus; its size doesn't grow with the corpus."""

    words: dict[bytes, int]  # frequent words by rank
    counts: np.ndarray  # their counts, and last that of text ends
    classes: dict[bytes, int]  # endings with a class of their own
    places: np.ndarray  # by rank: the word's class * WIDTH + its output within the class
    outputs: np.ndarray  # tokens of each output of each class
    others_once: np.ndarray  # words of each class that occur once and have no output of their own
    tokens: int
    distinct: int


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return (text or "").encode().lower().split()


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = Counter()
    for batch in batches:
        for text in batch["text"]:
            seen.update(_words(text))
            if len(seen) > COUNTED_WORDS:
                yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})
                seen.clear()
    yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())}).astype({"n": "int64"})


def most_frequent(counts: DataFrame, n: int) -> list[tuple[bytes, int]]:
    """At most `n` words (`word`, `c`) by falling count: all whose count is above that of the first word left out.

    The driver gets these words alone, and before them how many words have each of the highest counts. There are
    far fewer different counts than words: their sum is at most the number of tokens.
    """
    least, so_far = 1, 0
    for c, words in counts.groupBy("c").agg(F.count("*")).orderBy(F.desc("c")).limit(n + 1).collect():
        so_far += words
        if so_far > n:
            least = c + 1
            break
    return sorted(((bytes(word), c) for word, c in counts.filter(F.col("c") >= least).collect()), key=lambda row: (-row[1], row[0]))


def learn_vocabulary(training: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary of all training texts, and the full table of word counts (`word`, `c`)."""
    counts = materialize(
        training.select("text").mapInPandas(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("c"))
    )
    # At most 65,792 endings of one or two bytes.
    endings = (
        counts.groupBy(F.expr("substring(word, -2, 2)").alias("ending"))
        .agg(F.sum("c"), F.count("*"), F.sum((F.col("c") == 1).cast("long"))).collect()
    )
    texts = training.count()
    endings.sort(key=lambda row: (-row[1], bytes(row[0])))
    classes = {bytes(row[0]): k + 2 for k, row in enumerate(endings[: WIDTH - 2])}
    outputs, once = np.zeros((WIDTH, WIDTH)), np.zeros(WIDTH)
    for ending, n, _, ones in endings:
        outputs[classes.get(bytes(ending), 0), 0] += n
        once[classes.get(bytes(ending), 0)] += ones
    outputs[END, 0] = texts
    frequent, places, taken = most_frequent(counts, TABLE_WORDS), [], [1] * WIDTH
    for word, c in frequent:
        kind = classes.get(word[-2:], 0)
        places.append(kind * WIDTH + taken[kind] % WIDTH)
        if taken[kind] < WIDTH:
            outputs[kind, taken[kind]] = c
            outputs[kind, 0] -= c
            once[kind] -= c == 1
            taken[kind] += 1
    vocabulary = Vocabulary(
        {word: k for k, (word, _) in enumerate(frequent)}, np.array([*(c for _, c in frequent), texts]), classes,
        np.array([*places, END * WIDTH], dtype=np.int32), outputs, once, int(outputs.sum()), sum(row[2] for row in endings) + (texts > 0),
    )
    return vocabulary, counts


def among_others(vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """By class, log10 of what "another word" gives to one occurrence of a known word, and to all unknown words together.

    The part for unknown words is the share of words seen once (Good-Turing); it is all if no known word is left.
    """
    others = vocabulary.outputs[:, 0]
    unknown = np.where(others > 0, (vocabulary.others_once + 0.5) / (others + 1), 1)
    return np.log10(np.maximum(1 - unknown, 1e-9) / np.maximum(others, 1)), np.log10(unknown)


class Reader(dict):
    """Word to rank, or to -1 - class if it isn't in the table; remembers what it looked up."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__(vocabulary.words)
        self.vocabulary = vocabulary

    def __missing__(self, word: bytes) -> int:
        if len(self) > 5 * TABLE_WORDS:
            self.clear()
            self.update(self.vocabulary.words)
        found = self[word] = -1 - self.vocabulary.classes.get(word[-2:], 0)
        return found

    def read(self, text: str | None) -> np.ndarray:
        """The text's tokens, its end included as the last rank."""
        words = _words(text)
        return np.fromiter((*map(self.__getitem__, words), len(self.vocabulary.words)), dtype=np.int32, count=len(words) + 1)

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """What the network reads and predicts: class * WIDTH + output within the class."""
        return np.where(tokens < 0, (-1 - tokens) * WIDTH, self.vocabulary.places[np.maximum(tokens, 0)]).astype(np.int16)


def new_weights(vocabulary: Vocabulary) -> list[np.ndarray]:
    """Input table, recurrent weights of gates and candidate, and weights and bias of the softmaxes.

    The first softmax is over classes, the others over the words of each. Biases start as the frequencies.
    """
    random = np.random.default_rng(2)
    shapes = [(WIDTH * WIDTH, 3 * STATE), (STATE, 2 * STATE), (STATE, STATE), (1 + WIDTH, WIDTH, STATE)]
    weights = [random.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
    weights[0][:, :STATE] -= 1  # at first the state changes slowly
    outputs = vocabulary.outputs
    shares = np.vstack([outputs.sum(axis=1) + 0.5, np.where((outputs > 0) | (np.arange(WIDTH) == 0), outputs + 0.5, 0)])
    with np.errstate(divide="ignore"):
        bias = np.log(shares / shares.sum(axis=1, keepdims=True))
    return [*weights, np.maximum(bias, -1e4).astype(np.float32)[:, :, None]]


def step(weights: list[np.ndarray], a: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of the gated recurrent unit for several texts, given their rows of the input table: new state, gates and candidate."""
    _, gates, candidate = weights[:3]
    zr = 0.5 + 0.5 * np.tanh(0.5 * (a[:, : 2 * STATE] + h @ gates))
    z, r = zr[:, :STATE], zr[:, STATE:]
    n = np.tanh(a[:, 2 * STATE :] + (r * h) @ candidate)
    return h + z * (n - h), z, r, n


def _choices(places: np.ndarray) -> Iterator[tuple[slice, int, np.ndarray]]:
    """The softmaxes that tokens in order of `places` go through: which tokens, which softmax, and the right outputs."""
    classes = places // WIDTH
    yield slice(None), 0, classes
    starts = np.flatnonzero(np.diff(classes, prepend=-1)).tolist()
    for a, b in zip(starts, [*starts[1:], len(places)], strict=True):
        if classes[a] != END:  # the end is alone in its class
            yield slice(a, b), 1 + int(classes[a]), places[a:b] % WIDTH


def _softmax(weights: list[np.ndarray], number: int, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logits less their maximum, their exponentials, and the sum of these; one column for each state."""
    logits = weights[3][number] @ states.T + weights[4][number]
    logits -= logits.max(axis=0)
    shares = np.exp(logits)
    return logits, shares, shares.sum(axis=0)


def log_shares(weights: list[np.ndarray], states: np.ndarray, places: np.ndarray) -> np.ndarray:
    """log P(output) of each token, given the states after the tokens before it."""
    order = np.argsort(places, kind="stable")
    states, places, found = states[order], places[order], np.zeros(len(places), dtype=np.float32)
    for part, number, right in _choices(places):
        logits, _, total = _softmax(weights, number, states[part])
        found[part] += logits[right, np.arange(len(right))] - np.log(total)
    result = np.empty_like(found)
    result[order] = found
    return result


def _output_gradients(weights: list[np.ndarray], states: np.ndarray, places: np.ndarray, real: np.ndarray):
    """Gradients of the mean log-loss over the `real` tokens: of the softmaxes' weights and biases, and of the states."""
    order = np.argsort(places, kind="stable")
    sorted_states, places, share = states[order], places[order], real[order] / np.float32(max(real.sum(), 1))
    d_output, d_bias, d_sorted = np.zeros_like(weights[3]), np.zeros_like(weights[4]), np.zeros_like(states)
    for part, number, right in _choices(places):
        _, error, total = _softmax(weights, number, sorted_states[part])
        error /= total
        error[right, np.arange(len(right))] -= 1
        error *= share[part]
        d_output[number], d_bias[number] = error @ sorted_states[part], error.sum(axis=1, keepdims=True)
        d_sorted[part] += error.T @ weights[3][number]
    d_states = np.empty_like(states)
    d_states[order] = d_sorted
    return d_output, d_bias, d_states


def _gradients(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray, fresh: np.ndarray, real: np.ndarray, h: np.ndarray):
    """Gradients of the mean log-loss over a window (steps, lanes), and the state after it."""
    table, gates, candidate = weights[:3]
    kept, a = [], table[x]
    for t in range(len(x)):
        before = h * ~fresh[t][:, None]
        h, z, r, n = step(weights, a[t], before)
        kept.append((before, h, z, r, n))
    d_output, d_bias, from_output = _output_gradients(weights, np.concatenate([k[1] for k in kept]), y.ravel(), real.ravel())
    from_output = from_output.reshape(len(x), -1, STATE)
    d_inputs = np.empty((*x.shape, 3 * STATE), dtype=np.float32)
    back = np.zeros_like(h)
    for t in reversed(range(len(x))):
        before, _, z, r, n = kept[t]
        d = back + from_output[t]
        dn = d * z * (1 - n * n)
        dz = d * (n - before) * z * (1 - z)
        through = dn @ candidate.T
        dr = through * before * r * (1 - r)
        d_inputs[t] = np.concatenate([dz, dr, dn], axis=1)
        back = (d * (1 - z) + through * r + d_inputs[t][:, : 2 * STATE] @ gates.T) * ~fresh[t][:, None]
    d_inputs = d_inputs.reshape(-1, 3 * STATE)
    before, r = (np.concatenate([k[i] for k in kept]) for i in (0, 3))
    d_gates, d_candidate = before.T @ d_inputs[:, : 2 * STATE], (r * before).T @ d_inputs[:, 2 * STATE :]
    rows = x.ravel()
    order = np.argsort(rows, kind="stable")
    first = np.flatnonzero(np.diff(rows[order], prepend=-1))
    d_table = np.zeros_like(table)
    d_table[rows[order][first]] = np.add.reduceat(d_inputs[order], first, axis=0)
    return [d_table, d_gates, d_candidate, d_output, d_bias], h


def _windows(starts: np.ndarray, sizes: np.ndarray, tokens: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the next tokens of each lane that isn't at its end, and which of them are inside the lane.

    Lanes are stretches of one array of tokens, longest first; so memory doesn't depend on the longest one. A window
    has `STEPS` steps, or more where few lanes are left, up to `tokens` in all.
    """
    at = 0
    while active := np.searchsorted(-sizes, -at, side="left"):
        steps = at + np.arange(max(STEPS, tokens // active))[:, None]
        yield starts[:active] + np.minimum(steps, sizes[:active] - 1), steps < sizes[:active]
        at += len(steps)


def _joined(texts: list[np.ndarray], reader: Reader) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array: what the network predicts, what it reads before that, and where a text begins."""
    y = reader.places(np.concatenate(texts))
    fresh = np.zeros(len(y), dtype=bool)
    fresh[np.cumsum([0, *map(len, texts[:-1])])] = True
    return y, np.r_[y[-1:], y[:-1]], fresh  # a text's end is what is read before the next one


def train(weights: list[np.ndarray], texts: list[np.ndarray], reader: Reader, rate: float = 0.005) -> list[np.ndarray]:
    """Train on every token by truncated backpropagation (Adam); the state goes on from window to window."""
    weights = [w.copy() for w in weights]
    y, x, fresh = _joined(texts, reader)
    lanes = int(np.clip(len(y) // 1_000, 1, LANES))
    borders = len(y) * np.arange(lanes + 1) // lanes
    sizes = np.diff(borders)
    longest_first = np.argsort(-sizes, kind="stable")
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    h = np.zeros((lanes, STATE), dtype=np.float32)
    for done, (window, real) in enumerate(_windows(borders[longest_first], sizes[longest_first]), 1):
        gradients, h = _gradients(weights, x[window], y[window], fresh[window], real, h[: window.shape[1]])
        for w, m, s, g in zip(weights, mean, spread, gradients, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate / (1 - 0.9**done) * m / (np.sqrt(s / (1 - 0.99**done)) + 1e-8)
    return weights


def output_scores(weights: list[np.ndarray], texts: list[np.ndarray], reader: Reader) -> np.ndarray:
    """For each text, the sum of log10 P(output | everything before) over its tokens.

    Texts are read side by side, one behind the other in the same lane; each starts from an empty state.
    """
    lanes = min(LANES, len(texts))
    sizes, assigned = np.zeros(lanes, dtype=np.int64), [[] for _ in range(lanes)]
    for k in sorted(range(len(texts)), key=lambda k: -len(texts[k])):
        lane = int(sizes.argmin())
        assigned[lane].append(k)
        sizes[lane] += len(texts[k])
    longest_first = np.argsort(-sizes, kind="stable")
    in_order = [k for lane in longest_first for k in assigned[lane]]
    sizes = sizes[longest_first]
    y, x, fresh = _joined([texts[k] for k in in_order], reader)
    text = np.repeat(in_order, [len(texts[k]) for k in in_order])
    total, h = np.zeros(len(texts)), np.zeros((lanes, STATE), dtype=np.float32)
    for window, real in _windows(np.cumsum(sizes) - sizes, sizes, LANES * STEPS):
        h, states, inputs, begins = h[: window.shape[1]], [], weights[0][x[window]], fresh[window]
        for t in range(len(window)):
            h = step(weights, inputs[t], h * ~begins[t][:, None])[0]
            states.append(h)
        inside = real.ravel()
        logs = log_shares(weights, np.concatenate(states)[inside], y[window].ravel()[inside])
        total += np.bincount(text[window].ravel()[inside], logs, len(texts))
    return total / np.log(10)


def _blocks(reader: Reader, batch: pd.DataFrame) -> list[np.ndarray]:
    return [reader.read(text) for text in batch["text"]]


def _pack(weights: list[np.ndarray]) -> bytes:
    return b"".join(w.astype(np.float32).tobytes() for w in weights)


def _unpack(data: bytes, like: list[np.ndarray]) -> list[np.ndarray]:
    parts = np.split(np.frombuffer(data, dtype=np.float32), np.cumsum([w.size for w in like])[:-1])
    return [part.reshape(w.shape) for part, w in zip(parts, like, strict=True)]


def _average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total, n = 0.0, 0
    for batch in batches:
        for data, tokens in batch.itertuples(index=False):
            total, n = total + np.frombuffer(data, dtype=np.float32).astype(np.float64) * tokens, n + tokens
    if n:
        yield pd.DataFrame({"weights": [(total / n).astype(np.float32).tobytes()], "tokens": [n]})


def fit(training: DataFrame, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Train on all texts, an eighth of them first: each task on its own share, then the weights are averaged."""
    weights = new_weights(vocabulary)
    context = training.sparkSession.sparkContext
    first = F.pmod(F.xxhash64("text"), F.lit(8)) == 0
    for part in (training.filter(first), training.filter(~first)):
        shared = context.broadcast((tuple(vocabulary), weights))

        def learn(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            plain, own = shared.value
            reader, seen = Reader(Vocabulary(*plain)), 0
            for batch in batches:
                if len(batch):
                    texts = _blocks(reader, batch)
                    own = train(own, texts, reader)
                    seen += sum(map(len, texts))
            if seen:
                yield pd.DataFrame({"weights": [_pack(own)], "tokens": [seen]})

        learned = materialize(part.select("text").mapInPandas(learn, "weights binary, tokens long"))
        groups = max(1, int(learned.rdd.getNumPartitions() ** 0.5))
        for n in (groups, 1):
            learned = learned.repartition(n).mapInPandas(_average, "weights binary, tokens long")
        for row in learned.collect():  # one row, or none without texts
            weights = _unpack(row["weights"], weights)
    return weights


def score_documents(docs: DataFrame, is_training: Column) -> DataFrame:
    """`doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` of every row.

    Both scores are log10 probabilities of the whole text, its end included. `base_score` takes words on their own,
    each with one added to its count in the training texts; `score` is the network's. All unknown words count as
    one word, in `score` one for each class. The rows where `is_training` holds are learned from.

    Every row is kept. Null and empty texts consist of their end alone. Rows with the same id, or none, are scored
    on their own. Without training texts nothing is known, and classes are equally likely.
    """
    docs = with_key(docs)
    training = docs.filter(is_training).select("text")
    vocabulary, counts = learn_vocabulary(training)
    shared = docs.sparkSession.sparkContext.broadcast((tuple(vocabulary), fit(training, vocabulary)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain, weights = shared.value
        vocabulary = Vocabulary(*plain)
        reader = Reader(vocabulary)
        kind, output = np.divmod(vocabulary.places, WIDTH)
        word_score = np.where(output > 0, 0, np.log10(np.maximum(vocabulary.counts, 1)) + among_others(vocabulary)[0][kind])
        word_score[-1] = 0
        base = np.log10(vocabulary.counts + 1)
        for batch in batches:
            if not len(batch):
                continue
            texts = _blocks(reader, batch)
            inside = [text[text >= 0] for text in texts]
            yield pd.DataFrame({
                "_key": batch[KEY], "doc_id": batch["doc_id"].astype("Int64"), "n_tokens": [len(t) for t in texts],
                "n_known": [int((vocabulary.counts[t] > 0).sum()) for t in inside],
                "base": [base[t].sum() for t in inside],
                "inner": output_scores(weights, texts, reader) + [word_score[t].sum() for t in inside],
            })

    def rare_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(*shared.value[0])
        for batch in batches:
            words, keys, numbers = [], [], []
            for key, text in zip(batch[KEY], batch["text"], strict=True):
                found = Counter(w for w in _words(text) if w not in vocabulary.words)
                words += found.keys()
                numbers += found.values()
                keys += [key] * len(found)
            kinds = [vocabulary.classes.get(w[-2:], 0) for w in words]
            yield pd.DataFrame({"word": words, "_key": keys, "n": numbers, "kind": kinds})

    known, unknown = (F.array(*map(F.lit, values.tolist())) for values in among_others(vocabulary))
    c, n, kind = F.col("c"), F.col("n"), F.col("kind")
    rare = (
        docs.select(KEY, "text").mapInPandas(rare_words, "word binary, _key long, n int, kind int")
        .join(counts, "word", "left")
        .groupBy(KEY)
        .agg(
            F.sum(F.when(c.isNotNull(), n).otherwise(0)).alias("rare_known"),
            F.sum(n * F.log10(F.coalesce(c, F.lit(0)) + 1)).alias("rare_base"),
            F.sum(n * F.when(c.isNotNull(), F.log10(c) + F.get(known, kind)).otherwise(F.get(unknown, kind))).alias("rare_inner"),
        )
    )
    each = log10(vocabulary.tokens + vocabulary.distinct + 1)
    schema = "_key long, doc_id long, n_tokens long, n_known long, base double, inner double"
    return (
        docs.select(KEY, "doc_id", "text").mapInPandas(score, schema)
        .join(rare, KEY, "left").fillna(0, ["rare_known", "rare_base", "rare_inner"])
        .select(
            KEY, "doc_id", "n_tokens", (F.col("n_known") + F.col("rare_known")).alias("n_known"),
            F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (F.col("base") + F.col("rare_base") - F.col("n_tokens") * each).alias("base_score"),
            (F.col("inner") + F.col("rare_inner")).alias("score"),
        )
        .drop(KEY)
    )
