"""Quality classifier: random-indexing word vectors pooled per document, and a small neural network.

Every word has a sparse random index vector. A word's vector is the sum of the index vectors of the words around it in a
sample of documents, so words used alike get similar vectors. A document is the mean vector of its words,
once by occurrence and once by distinct word, beside its length. A network with one hidden layer turns that into a
score, and a temperature fitted on documents it has not seen makes the score a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.words import hash_words, mix, runs, slices

#: About how many labelled documents the vectors and the network are fitted on; their texts go to the driver.
LABELLED_DOCUMENTS = 6_000
DIMENSIONS = 48
#: Word vectors; words whose hashes fall together share one.
VECTORS = 1 << 15
HIDDEN = 24
NEAR = 2
EPOCHS = 60
_SEED = 11


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, scaling of the pooled values, the network's two layers, and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float


def apart(text: Column) -> Column:
    """The text with runs of symbols as words of their own; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([^\p{L}\p{N}\s.,;:'\"-]++)", " $1 ")


def word_vectors(text: pa.Array) -> np.ndarray:
    """A unit vector for each word bucket, from the words near it in the texts."""
    rng = np.random.default_rng(_SEED)
    index = np.where(rng.random((VECTORS, DIMENSIONS)) < 0.1, rng.choice((-1.0, 1.0), (VECTORS, DIMENSIONS)), 0)
    total = np.zeros((VECTORS, DIMENSIONS))
    for part in slices(text):
        hashes, _, _, bounds = hash_words(part)
        word, row = _bucket(mix(hashes) >> np.uint64(20)), np.repeat(np.arange(len(part)), np.diff(bounds))
        for k in range(1, NEAR + 1):
            same = row[k:] == row[:-k]
            for a, b in ((word[k:][same], word[:-k][same]), (word[:-k][same], word[k:][same])):
                for d in range(DIMENSIONS):
                    total[:, d] += np.bincount(a, index[b, d], VECTORS)
    # A word's own index vector keeps words apart that the sample holds rarely or never.
    total += index
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _bucket(element: np.ndarray) -> np.ndarray:
    return (element & np.uint64(VECTORS - 1)).astype(np.int64)


def pool(text: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The pooled values of each text; all zero without words."""
    out = []
    for part in slices(text):
        hashes, _, _, bounds = hash_words(part)
        row, element, times = runs(hashes, bounds, 1, whole_if_short=True)
        pooled = np.zeros((len(part), 2 * DIMENSIONS + 2), np.float32)
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        if len(starts):
            vector = vectors[_bucket(element)]
            n, distinct = np.add.reduceat(times, starts), np.diff(starts, append=len(row))
            pooled[row[starts], :DIMENSIONS] = np.add.reduceat(vector * times[:, None].astype(np.float32), starts) / n[:, None]
            pooled[row[starts], DIMENSIONS:-2] = np.add.reduceat(vector, starts) / distinct[:, None]
            pooled[row[starts], -2], pooled[row[starts], -1] = np.log1p(n), np.log(distinct / n)
        out.append(pooled)
    return np.concatenate(out) if out else np.zeros((0, 2 * DIMENSIONS + 2), np.float32)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1))], 1)


def _logits(pooled: np.ndarray, mean: np.ndarray, spread: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    hidden = np.tanh(_with_one(np.clip((pooled - mean) / spread, -8, 8)) @ first)
    return _with_one(hidden) @ second


def fit_quality(labelled: DataFrame, label: str = "quality", documents: int = LABELLED_DOCUMENTS) -> QualityModel:
    """Fit on ``text`` and ``label`` (0 or 1); null labels are ignored, a null text counts as empty.

    About ``documents`` rows are used, chosen by a hash of the text. A fifth of them sets the temperature only.
    A model learned from no documents gives every text 0.5.
    """
    labelled = labelled.where(F.col(label).isNotNull()).select("text", F.col(label).cast("double").alias("label"))
    share = min(1.0, documents / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1_000_000)) < share * 1_000_000)
    table = chosen.select(apart(F.col("text")).alias("text"), "label").orderBy(F.xxhash64("text"), "label").toArrow().combine_chunks()
    if not table.num_rows:
        values = 2 * DIMENSIONS + 2
        return QualityModel(np.zeros((VECTORS, DIMENSIONS), np.float32), np.zeros(values), np.ones(values), np.zeros((values + 1, HIDDEN)), np.zeros(HIDDEN + 1), 1.0)
    text, wanted = table["text"].combine_chunks(), table["label"].to_numpy()
    vectors = word_vectors(text)
    pooled = pool(text, vectors)
    mean, spread = pooled.mean(0), pooled.std(0) + 1e-3
    seen = np.arange(len(wanted)) % 5 != 0
    first, second = _train(_with_one(np.clip((pooled[seen] - mean) / spread, -8, 8)), wanted[seen])
    unseen = _logits(pooled[~seen], mean, spread, first, second)
    loss = lambda t: np.logaddexp(0, unseen / t).sum() - (wanted[~seen] * unseen / t).sum()
    temperature = min(np.geomspace(0.3, 10, 60), key=loss)
    return QualityModel(vectors, mean, spread, first, second, float(temperature))


def _train(x: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both layers by Adam on the log loss, with a little weight decay."""
    rng = np.random.default_rng(_SEED)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), rng.normal(0, HIDDEN**-0.5, HIDDEN + 1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for some in np.array_split(order, len(order) // 128 + 1):
            step += 1
            hidden = np.tanh(x[some] @ layers[0])
            wrong = (1 / (1 + np.exp(-np.clip(_with_one(hidden) @ layers[1], -30, 30))) - wanted[some]) / max(len(some), 1)
            back = np.outer(wrong, layers[1][:-1]) * (1 - hidden**2)
            for w, (m, v), g in zip(layers, moments, (x[some].T @ back, _with_one(hidden).T @ wrong)):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return layers[0], layers[1]


def quality_of(model: QualityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is of good quality; null and empty texts get one too."""

    @F.arrow_udf(T.DoubleType())
    def score(column: pa.Array) -> pa.Array:
        logits = _logits(pool(column, model.vectors), model.mean, model.spread, model.first, model.second)
        return pa.array(1 / (1 + np.exp(-np.clip(logits / model.temperature, -500, 500))))

    return score(apart(text))
