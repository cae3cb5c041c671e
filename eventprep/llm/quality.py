"""Text quality by ordinal regression on graded ratings.

All grades share one set of weights over hashed features of the text; ordered
thresholds turn its score into a probability for every grade. That gives an
expected grade to rank by, and the probability of a grade or better to select by.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventprep.llm.hashed_text import hash_slices, text_slices

BUCKETS = 1 << 16
#: Rated documents that training may use.
SAMPLE = 4000

_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: The kind of each byte: letters and digits are alike, all else stays as it is.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[128:] = ord("a")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")


def _features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashed features of ranges of rows, three for each word, and where each text's begin.

    A word gives itself, its shape (``Aa,`` for ``Hello,``) and whether it repeats the one before.
    """
    for first, last, data, offsets in text_slices(column, 1_000_000):
        inside = np.concatenate([[False], ~_BLANK[data], [False]])
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        words = hash_slices(data, starts, ends)
        shape = _SHAPE[data]
        turns = np.ones(len(data), bool)
        turns[1:] = shape[1:] != shape[:-1]
        turns[starts] = True
        at = np.concatenate([[0], np.cumsum(turns)])
        shapes = hash_slices(shape[turns], at[starts], at[ends])
        repeats = np.concatenate([[0], words[1:] == words[:-1]]).astype(np.uint64)[: len(words)]
        rows = np.stack([words % BUCKETS, (shapes ^ np.uint64(0x5A5A)) % BUCKETS, repeats], 1).astype(np.int32)
        yield first, last, rows.ravel(), 3 * np.searchsorted(starts, offsets)


@dataclass
class OrdinalModel:
    """``thresholds[k]`` is the score at which grade ``k + 1`` or better becomes likelier than not."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 on, or better."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -30, 30)))


def _means(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return (sums[cuts[1:]] - sums[cuts[:-1]]) / np.maximum(np.diff(cuts), 1)


def train(features: np.ndarray, cuts: np.ndarray, grades: np.ndarray, n_grades: int, steps: int = 80, decay: float = 1e-5) -> OrdinalModel:
    """Maximise the likelihood of ``grades``; text ``i`` owns ``features[cuts[i]:cuts[i + 1]]``."""
    sizes = np.diff(cuts)
    # Each feature of a text once, with its share of the text.
    pairs, counts = np.unique(np.repeat(np.arange(len(grades)), sizes) * BUCKETS + features, return_counts=True)
    owner, features = np.divmod(pairs, BUCKETS)
    values = counts / sizes[owner]
    above = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(0.001, 0.999)
    first = np.log((1 - above) / above)
    # The first threshold and the logarithms of the gaps between them, which keep them in order.
    weights, spread = np.zeros(BUCKETS), np.concatenate([first[:1], np.log(np.maximum(np.diff(first), 0.01))])
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, spread)]
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([spread[:1], np.exp(spread[1:])]))
        tails = OrdinalModel(weights, thresholds).tails(np.bincount(owner, weights[features] * values, len(grades)))
        tails = np.pad(tails, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        rows = np.arange(len(grades))
        lower, upper = tails[rows, grades], tails[rows, grades + 1]
        chance = np.maximum(lower - upper, 1e-9)
        pull = (lower + upper - 1) / len(grades)
        by_threshold = np.zeros(n_grades + 1)
        np.add.at(by_threshold, grades, lower * (1 - lower) / chance / len(grades))
        np.add.at(by_threshold, grades + 1, -upper * (1 - upper) / chance / len(grades))
        later = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        gradients = np.bincount(features, pull[owner] * values, BUCKETS) + decay * weights, later * np.exp(np.append(0, spread[1:]))
        for value, gradient, (mean, square), rate in zip((weights, spread), gradients, moments, (0.5, 0.05), strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(weights, np.cumsum(np.concatenate([spread[:1], np.exp(spread[1:])])))


def fit(documents: DataFrame, ratings: DataFrame, grades: int, sample: int = SAMPLE) -> OrdinalModel:
    """Train on up to ``sample`` rated documents, taken by hashed ``doc_id``.

    ``ratings`` has ``doc_id`` and ``grade``, 0 to ``grades - 1``; other values are left out.
    Without any rating every grade is as likely as the next.
    """
    known = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).where(F.col("grade").between(0, grades - 1) & F.col("doc_id").isNotNull())
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64(F.lit("quality"), "doc_id"), "doc_id").limit(sample)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "grade")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, found, cuts in _features(batch.column("text")):
                lists = pa.ListArray.from_arrays(cuts.astype(np.int32), found)
                yield pa.RecordBatch.from_arrays([lists, batch.column("grade").slice(first, last - first)], ["features", "grade"])

    found = rows.mapInArrow(features, "features array<int>, grade int").toArrow().combine_chunks()
    if not found.num_rows:
        return OrdinalModel(np.zeros(BUCKETS), np.log(np.arange(1, grades) / np.arange(grades - 1, 0, -1)))
    lists = found["features"]
    cuts = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
    return train(np.concatenate([x.values.to_numpy() for x in lists]), cuts, found["grade"].to_numpy().astype(int), grades)


def score(documents: DataFrame, model: OrdinalModel, grade: int = 1, least: float = 0.5) -> DataFrame:
    """Rate every whole text: ``doc_id``, ``expected_grade``, ``tail_probability`` and ``selected``.

    ``tail_probability`` is the chance of ``grade`` or better; a document is selected from
    ``least`` on. Texts without words, or NULL, are scored as the average text. Other
    columns are ignored; repeated rows are scored each.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, features, cuts in _features(batch.column("text")):
                tails = shared.value.tails(_means(shared.value.weights[features], cuts))
                columns = tails.sum(1), tails[:, grade - 1], tails[:, grade - 1] >= least
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), *map(pa.array, columns)], ["doc_id", "expected_grade", "tail_probability", "selected"]
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, expected_grade double, tail_probability double, selected boolean")
