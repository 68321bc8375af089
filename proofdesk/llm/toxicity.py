"""Toxic passages and document scores from a linear-chain conditional random field.

Documents are labelled, words are not: a word of a toxic document counts as toxic if it, or how it
begins, is far more frequent among toxic documents than among others. On these labelled tokens the
field learns a weight for each word and beginning, and how toxic and other words follow each other.
Forward-backward marginals give the chance of every word to be toxic; words over one half make up the
offending spans, and a logistic curve turns a text's marginals into its score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bound of the labelled sample that the model is fitted on.
MOST_TOXIC, MOST_OTHER = 800, 1600
# Words of a chain; a longer text is several chains.
CHAIN = 64
BEGINNINGS = (4, 5)
# A telling word is in more toxic documents than expected by so many standard deviations.
LEAST_EXCESS = 4.0
STEPS, RATE, DECAY = 40, 0.5, 1e-3
THRESHOLD = 0.3
BATCH_WORDS = 500_000

WORD = re.compile(r"[^\W\d_]+")
RESULT = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def features(word: str) -> list[tuple[int, str]]:
    """A word and its beginnings, each with its place in ``Model.weights``."""
    return [(0, word), *((i, word[:n]) for i, n in enumerate(BEGINNINGS, 1))]


def marginals(emission: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each word to be toxic, and the expected transitions, for ``emission`` (chains, words): the
    log weight of toxic over other. ``follows`` holds the log weights of a label (row) before another."""
    chains, length = emission.shape
    weight = np.exp(np.clip(np.stack([np.zeros_like(emission), emission], axis=2), -30, 30))
    step = np.exp(follows)
    forward, backward = np.empty_like(weight), np.ones_like(weight)
    forward[:, 0] = weight[:, 0] / weight[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = (forward[:, t - 1] @ step) * weight[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (weight[:, t + 1] * backward[:, t + 1]) @ step.T
        backward[:, t] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    pairs = forward[:, :-1, :, None] * step * (weight * backward)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return both[:, :, 1] / both.sum(axis=2), pairs


@dataclass
class Model:
    """weights: of words, then of their beginnings; follows: by label and next label; curve: of a text's score."""
    weights: list[dict[str, float]]
    bias: float
    follows: np.ndarray
    curve: np.ndarray

    def __post_init__(self) -> None:
        # Words that begin like none of these have no weights.
        self.starts = {f[:BEGINNINGS[0]] for weights in self.weights for f in weights}

    def emission(self, words: list[str]) -> np.ndarray:
        """The log weight of toxic over other for each word."""
        starts, total = self.starts, np.full(len(words), self.bias)
        for at in [i for i, w in enumerate(words) if w[:BEGINNINGS[0]] in starts]:
            total[at] += sum(self.weights[kind].get(f, 0.0) for kind, f in features(words[at]))
        return total

    def chances(self, emissions: list[np.ndarray]) -> list[np.ndarray]:
        """The marginals of all words of several texts, whose chains are computed side by side."""
        # What fills up a text's last chain is surely not toxic; it comes after all its words.
        whole = [-(-len(e) // CHAIN) * CHAIN for e in emissions]
        ends = np.cumsum(whole)
        chains = np.full(int(ends[-1]) if whole else 0, -30.0)
        for end, size, emission in zip(ends, whole, emissions):
            chains[end - size:end - size + len(emission)] = emission
        found = toxic_only(chains.reshape(-1, CHAIN), self.follows).ravel()
        return [found[end - size:end - size + len(e)] for end, size, e in zip(ends, whole, emissions)]

    def score(self, chances: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(summary(chances) @ self.curve, -30, 30))))


def toxic_only(emission: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """As ``marginals`` without the transitions, on ratios of the two labels' weights."""
    ratio, (stay, enter), (leave, last) = np.exp(np.clip(emission.T, -30, 30)), np.exp(follows[0]), np.exp(follows[1])
    ahead, behind = np.empty_like(ratio), np.ones_like(ratio)
    ahead[0] = ratio[0]
    for t in range(1, len(ratio)):
        ahead[t] = ratio[t] * (enter + ahead[t - 1] * last) / (stay + ahead[t - 1] * leave)
    for t in range(len(ratio) - 2, -1, -1):
        now = ratio[t + 1] * behind[t + 1]
        behind[t] = (leave + now * last) / (stay + now * enter)
    odds = ahead * behind
    return (odds / (1 + odds)).T


def summary(chances: np.ndarray) -> np.ndarray:
    """What a text's score is made from: a constant, the expected toxic words, the surest word."""
    return np.array([1.0, np.log1p(chances.sum()), chances.max(initial=0.0)])


def _token_labels(texts: list[list[str]], toxic: np.ndarray) -> set[tuple[int, str]]:
    """Words and beginnings that are telling of toxic documents."""
    inside, outside = Counter(), Counter()
    for words, bad in zip(texts, toxic):
        (inside if bad else outside).update({f for w in set(words) for f in features(w)})
    share = toxic.mean()
    expected = {f: (n + outside[f]) * share for f, n in inside.items()}
    return {f for f, n in inside.items() if n - expected[f] >= LEAST_EXCESS * np.sqrt(expected[f] + 1)}


def fit(texts: list[str], labels: list[int]) -> Model:
    """A model from labelled documents; without toxic ones, or without others, it scores all texts low."""
    words, toxic = [WORD.findall(t.lower()) for t in texts], np.array(labels, dtype=bool)
    telling = _token_labels(words, toxic)
    chains = [(w[i:i + CHAIN], bad) for w, bad in zip(words, toxic) for i in range(0, len(w), CHAIN)]
    truth = [[bad and any(f in telling for f in features(w)) for w in chain] for chain, bad in chains]
    # All chains with a toxic word, and as many others.
    with_toxic = [i for i, t in enumerate(truth) if any(t)]
    others = [i for i, t in enumerate(truth) if not any(t)]
    others = others[::max(1, len(others) // (len(with_toxic) + 100))]
    if not with_toxic:
        return Model([{}, {}, {}], -10.0, np.zeros((2, 2)), np.array([-5.0, 0.0, 0.0]))
    index: dict[tuple[int, str], int] = {}
    rows, columns = [], []
    picked = with_toxic + others
    emission_of = np.full((len(picked), CHAIN), -30.0)
    wanted = np.zeros((len(picked), CHAIN))
    for row, i in enumerate(picked):
        wanted[row, :len(truth[i])] = truth[i]
        for at, word in enumerate(chains[i][0]):
            for feature in features(word):
                rows.append(row * CHAIN + at)
                columns.append(index.setdefault(feature, len(index)))
    rows, columns = np.array(rows), np.array(columns)
    real = np.zeros(emission_of.size, dtype=bool)
    real[rows] = True
    real = real.reshape(emission_of.shape)
    weights, bias, follows = np.zeros(len(index)), -2.0, np.zeros((2, 2))
    label = wanted.astype(int)
    seen = np.zeros((2, 2))
    both = real[:, :-1] & real[:, 1:]
    np.add.at(seen, (label[:, :-1][both], label[:, 1:][both]), 1)
    squares, square_bias, square_follows = np.full(len(index), 1e-6), 1e-6, np.full((2, 2), 1e-6)
    for _ in range(STEPS):
        emission = np.bincount(rows, weights[columns], emission_of.size).reshape(emission_of.shape) + bias
        chance, pairs = marginals(np.where(real, emission, -30.0), follows)
        gap = np.where(real, wanted - chance, 0.0)
        slope = np.bincount(columns, gap.ravel()[rows], len(index)) - DECAY * len(picked) * weights
        squares += slope ** 2
        weights += RATE * slope / np.sqrt(squares)
        square_bias += gap.sum() ** 2
        bias += RATE * gap.sum() / np.sqrt(square_bias)
        turn = seen - pairs[both].sum(axis=0) - DECAY * len(picked) * follows
        square_follows += turn ** 2
        follows += RATE * turn / np.sqrt(square_follows)
    kept = [{f: float(weights[i]) for (kind, f), i in index.items() if kind == k and abs(weights[i]) > 0.05}
            for k in range(len(BEGINNINGS) + 1)]
    model = Model(kept, float(bias), follows, np.zeros(3))
    summaries = np.array([summary(c) for c in model.chances([model.emission(w) for w in words])])
    model.curve = _logistic(summaries, toxic.astype(float))
    return model


def _logistic(inputs: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Coefficients by Newton's method, held small by a penalty."""
    curve, penalty = np.zeros(inputs.shape[1]), np.diag([0.01, 0.1, 0.1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty
        curve += np.linalg.solve(bend, inputs.T @ (truth - chance) - penalty @ curve)
    return curve


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic): at most MOST_TOXIC toxic documents and
    MOST_OTHER others, the first by a hash of their id. Rows with a null are left out."""
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    chosen = (known.where("toxic = 1").orderBy(order, "doc_id").limit(MOST_TOXIC)
                   .unionByName(known.where("toxic = 0").orderBy(order, "doc_id").limit(MOST_OTHER)))
    rows = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select("doc_id", "text", "toxic").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r["toxic"]))
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def _spans(text: str, chances: np.ndarray) -> list[dict]:
    """Where toxic words stand in ``text``, neighbours joined."""
    toxic, spans, last = set(np.flatnonzero(chances > 0.5).tolist()), [], -2
    for at, found in enumerate(WORD.finditer(text) if toxic else ()):
        if at in toxic:
            if at == last + 1:
                spans[-1]["end"] = found.end()
            else:
                spans.append({"start": found.start(), "end": found.end()})
            last = at
    return spans


def score_texts(texts: list[str | None], model: Model) -> list[dict]:
    """A row of ``RESULT`` for each text. Up to BATCH_WORDS words are held at a time, or one text."""
    rows, waiting, size = [], [], 0
    for at, text in enumerate(texts):
        found = (text or "").lower()
        words = WORD.findall(found)
        if len(found) != len(text or ""):  # a letter that grows in lower case would shift all places behind it
            found, words = text, [word.lower() for word in WORD.findall(text)]
        waiting.append((found, model.emission(words)))
        size += len(waiting[-1][1])
        if size >= BATCH_WORDS or at == len(texts) - 1:
            for (found, _), chances in zip(waiting, model.chances([w[1] for w in waiting])):
                rows.append({"score": model.score(chances), "spans": _spans(found, chances)})
            waiting, size = [], 0
    return rows


def toxicity(text: Column, model: Model) -> Column:
    """A struct for each text: score from 0 to 1, and spans, the offsets (start, end) of toxic passages in
    characters. A null or empty text has the score of one without toxic words."""
    @F.arrow_udf("struct<score: double, spans: array<struct<start: bigint, end: bigint>>>")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts.to_pylist(), model), RESULT)
    return scored(text)


def held_out() -> Column:
    """Whether a document is kept from learning: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
