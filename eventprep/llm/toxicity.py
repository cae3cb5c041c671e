"""Toxicity by a convolutional text classifier.

Words are hashed to embeddings. Filters of several widths slide over a whole text,
and the strongest response of each filter feeds a logistic output, so a few words
decide however long the text is. All labelled documents take part: three in four train the
network, in parts that learn side by side and are averaged after each pass, and the others set
the thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventprep.llm.hashed_text import hash_words, text_slices
from eventprep.llm.shared import written

BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
#: Labelled documents that one task learns from before weights are averaged.
DOCUMENTS_PER_PART = 8000
#: Times that training goes over all documents.
PASSES = 6
#: Documents, and about how many words, that one step of training takes.
STEP_DOCUMENTS = 64
STEP_WORDS = 200_000
#: Score from which a document counts as toxic, all languages taken together.
CUT = 0.7
#: Languages with fewer toxic documents to calibrate on share the common threshold.
LEAST_TOXIC = 25

_PAD = BUCKETS  # an embedding of zeros, that stands after each text
_OTHER_WEIGHTS = sum(WIDTHS) * DIMENSIONS * FILTERS + 2 * FILTERS * len(WIDTHS) + 1
#: Rows of the matrix that holds all weights: one for each embedding, and the rest laid end to end.
_ROWS = BUCKETS + 1 - -_OTHER_WEIGHTS // DIMENSIONS
#: Weights are averaged as whole multiples of this, so that no order of adding changes them.
_UNIT = 2.0**-32


def _padded(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word buckets of ranges of rows, with padding after each text, and where each text starts."""
    gap = max(WIDTHS)
    for first, last, data, offsets in text_slices(column, 1_000_000):
        words = hash_words(data, offsets)
        starts = words.starts[:-1] + gap * np.arange(last - first)
        ids = np.full(len(words.hashes) + gap * (last - first), _PAD, np.int32)
        ids[np.arange(len(words.hashes)) + gap * np.repeat(np.arange(last - first), words.counts)] = words.hashes % BUCKETS
        yield first, last, ids, starts


@dataclass
class Network:
    """Weights of the classifier; ``filters[w]`` has shape ``(width, dimensions, filters)``."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    intercept: float
    shift: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def prepare(self) -> Network:
        """Multiply every embedding with every filter once, so that scoring only adds them up."""
        self.tables = [[(self.embeddings @ f).astype(np.float32) for f in own] for own in self.filters]
        return self

    def pooled(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Strongest response of each filter in each text."""
        out = []
        for own in self.tables:
            reach = len(ids) - len(own) + 1
            response = own[0][ids[:reach]]
            for k, table in enumerate(own[1:], 1):
                response += table[ids[k : k + reach]]
            out.append(np.maximum.reduceat(response, starts, axis=0))
        return np.concatenate(out, 1)

    def logits(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.maximum(self.pooled(ids, starts) + self.biases, 0) @ self.output + self.intercept + self.shift


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _views(weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Embeddings, filters, biases, output and intercept as views of the matrix of all weights."""
    n = FILTERS * len(WIDTHS)
    shapes = [*((w, DIMENSIONS, FILTERS) for w in WIDTHS), (n,), (n,), (1,)]
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    rest = np.split(weights[BUCKETS + 1 :].reshape(-1)[: ends[-1]], ends[:-1])
    rest = [part.reshape(shape) for part, shape in zip(rest, shapes, strict=True)]
    return weights[: BUCKETS + 1], rest[:-3], *rest[-3:]


def _untrained(odds: np.ndarray) -> np.ndarray:
    """Start embeddings from how much more often toxic texts hold a word, so that training begins at likely words."""
    seed = np.random.default_rng(7)
    weights = np.zeros((_ROWS, DIMENSIONS))
    embeddings, filters, _, output, intercept = _views(weights)
    embeddings[:] = seed.normal(0, 0.1, embeddings.shape)
    embeddings[:BUCKETS, 0] = odds
    embeddings[_PAD] = 0
    for f in filters:
        f[:] = seed.normal(0, 0.3 / len(f), f.shape)
        f[:, 0, :] = np.abs(f[:, 0, :]) + 0.5 / len(f)
    output[:] = 1.0 / len(output)
    intercept[:] = -1.0
    return weights


def _learn(weights: np.ndarray, speed: np.ndarray, texts: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray, rate: float) -> None:
    """One step of training, in place, on texts given as padded word buckets.

    ``speed`` sums the squares of each weight's gradients; ``importance`` is that of clean and toxic documents.
    """
    embeddings, filters, biases, output, intercept = _views(weights)
    _, *others = _views(speed)
    ids = np.concatenate(texts)
    ends = np.cumsum([len(t) for t in texts])
    vectors = embeddings[ids]
    tops, places = [], []
    for f in filters:
        reach = len(ids) - len(f) + 1
        response = sum(vectors[k : k + reach] @ f[k] for k in range(len(f)))
        at = np.array([start + response[start : end - len(f) + 1].argmax(0) for start, end in zip([0, *ends[:-1]], ends, strict=True)])
        tops.append(np.take_along_axis(response, at, 0))
        places.append(at)
    hidden = np.maximum(np.concatenate(tops, 1) + biases, 0)
    error = (_sigmoid(hidden @ output + intercept) - toxic) * importance[toxic] / len(texts)
    back = np.outer(error, output) * (hidden > 0)
    steps = [np.zeros_like(f) for f in filters]
    touched, gradients = [], []
    for w, (f, at) in enumerate(zip(filters, places, strict=True)):
        mine = back[:, w * FILTERS : (w + 1) * FILTERS]
        for k in range(len(f)):
            # Only the word under the strongest response of a filter learns.
            steps[w][k] += np.einsum("nfd,nf->df", vectors[at + k], mine)
            touched.append(ids[at + k].ravel())
            gradients.append((mine[:, :, None] * f[k].T).reshape(-1, DIMENSIONS))
    rows, which = np.unique(np.concatenate(touched), return_inverse=True)
    moved = np.zeros((len(rows), DIMENSIONS))
    np.add.at(moved, which, np.concatenate(gradients))
    moved[rows == _PAD] = 0
    speed[rows] += moved**2
    embeddings[rows] -= rate * moved / np.sqrt(speed[rows] + 1e-8)
    intercept -= 10 * rate * error.sum()
    for v, squares, g in zip([*filters, biases, output], [*others[0], *others[1:3]], [*steps, back.sum(0), hidden.T @ error], strict=True):
        squares += g**2
        v -= rate * g / np.sqrt(squares + 1e-8)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """The documents of each training step and their part's number, however the rows arrive in batches."""
    part, texts, toxic, words = None, [], [], 0
    for batch in batches:
        lists = batch.column("words")
        offsets, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
        rows = zip(batch.column("part").to_pylist(), batch.column("toxic").to_pylist(), offsets[:-1], offsets[1:], strict=True)
        for own, label, start, end in rows:
            if texts and (own != part or len(texts) == STEP_DOCUMENTS or words + end - start > STEP_WORDS):
                yield part, texts, np.array(toxic)
                texts, toxic, words = [], [], 0
            part = own
            texts.append(ids[start:end].copy())
            toxic.append(label)
            words += end - start
    if texts:
        yield part, texts, np.array(toxic)


def _one_pass(rows: DataFrame, weights: np.ndarray, speed: np.ndarray, importance: np.ndarray, rate: float) -> None:
    """Let each part of ``rows`` learn from the same weights, and set every weight to the mean of the parts that changed it."""
    shared = rows.sparkSession.sparkContext.broadcast((weights, speed))
    names = [f"{kind}{d}" for kind in "ws" for d in range(DIMENSIONS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def changes() -> pa.RecordBatch:
            both = np.concatenate([mine, squares], 1)
            at = np.flatnonzero((both != start).any(1))
            columns = np.rint(both[at] / _UNIT).astype(np.int64).T
            return pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), *map(pa.array, columns)], ["at", *names])

        start, part = np.concatenate(shared.value, 1), None
        for own, texts, toxic in _steps(batches):
            if own != part:
                if part is not None:
                    yield changes()
                mine, squares, part = shared.value[0].copy(), shared.value[1].copy(), own
            _learn(mine, squares, texts, toxic, importance, rate)
        if part is not None:
            yield changes()

    sums = [F.sum(c).alias(c) for c in names]
    found = rows.mapInArrow(run, ", ".join(f"{c} long" for c in ["at", *names])).groupBy("at").agg(F.count("*").alias("parts"), *sums).toArrow()
    means = np.stack([found[c].to_numpy() for c in names], 1) * _UNIT / found["parts"].to_numpy()[:, None]
    at = found["at"].to_numpy()
    weights[at], speed[at] = means[:, :DIMENSIONS], means[:, DIMENSIONS:]
    shared.destroy()


def train(rows: DataFrame) -> Network:
    """Fit the network to ``words`` (padded word buckets) and ``toxic`` (0 and 1), numbered by ``part``."""
    totals = np.zeros(2)
    for label, n in rows.groupBy("toxic").count().collect():
        totals[label] = n
    seen = np.zeros((2, BUCKETS + 1))
    counts = rows.select("toxic", F.explode(F.array_distinct("words")).alias("word")).groupBy("toxic", "word").count().toArrow()
    seen[counts["toxic"].to_numpy(), counts["word"].to_numpy()] = counts["count"].to_numpy()
    share = (seen[:, :BUCKETS] + 2) / (totals[:, None] + 4)
    odds = np.log(share[1] / share[0]) - np.log((totals[0] + 4) / (totals[1] + 4))
    weights = _untrained(np.clip(odds, -3, 6))
    speed = np.zeros_like(weights)
    # Both classes count alike, however rare toxic documents are.
    importance = totals.sum() / (2 * totals)
    for turn in range(PASSES):
        _one_pass(rows, weights, speed, importance, 0.05 * (1 - turn / PASSES))
    embeddings, filters, biases, output, intercept = _views(weights)
    return Network(embeddings, filters, biases, output, float(intercept[0])).prepare()


def best_cut(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The cut with the best balance (F1) of precision and recall, in the middle of its gap.

    ``toxic`` and ``clean`` count the documents of each of the different ``logits``.
    """
    order = np.argsort(-logits)
    hits = np.cumsum(toxic[order])
    at = int((2 * hits / (hits + np.cumsum(clean[order]) + toxic.sum())).argmax())
    high = logits[order[at]]
    low = logits[order[at + 1]] if at + 1 < len(order) else high - 1
    return float(max((high + low) / 2, high - 1))


def _counted_logits(rows: DataFrame, net: Network) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Languages, logits to two decimals, and how many toxic and clean documents of ``rows`` have them."""
    shared = rows.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = np.zeros(1, int)
        for batch in batches:
            logits = [shared.value.logits(t.values.to_numpy(), start)[0] for t in batch.column("words")]
            places = np.rint(100 * np.clip(np.array(logits, float), -100, 100)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(places), batch.column("toxic")], ["lang", "place", "toxic"])

    found = rows.mapInArrow(run, "lang string, place int, toxic int").groupBy("lang", "place")
    found = found.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).orderBy("lang", "place").toArrow()
    return np.array(found["lang"].to_pylist(), object), found["place"].to_numpy() / 100, found["toxic"].to_numpy(), found["clean"].to_numpy()


def fit(documents: DataFrame, labels: DataFrame) -> Network | float:
    """Train on all labelled documents, one in four of them for calibration only.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are left out). Which documents
    calibrate is decided by hashed ``doc_id``, the same at every run. If one class is missing, the
    result is the toxic share itself, 0 without any label.
    """
    order = F.xxhash64(F.lit("toxicity"), "doc_id")
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null")
    known = known.where("toxic in (0, 1)").dropDuplicates(["doc_id"])
    parts = known.count() // DOCUMENTS_PER_PART + 1
    # Few labels would be broadcast and many shuffled; the same join for all keeps disk use in proportion to the input.
    rows = documents.select("doc_id", "text", "lang").join(known.hint("merge"), "doc_id")
    part = F.pmod(F.shiftright(order, 2), F.lit(parts)).cast("int")
    side = (F.pmod(order, F.lit(4)) == 0).alias("held")
    rows = rows.select(F.col("text").cast("string"), F.col("lang").cast("string"), "toxic", side, part.alias("part"), order.alias("place"))

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, ids, starts in _padded(batch.column("text")):
                own = batch.slice(first, last - first)
                words = pa.ListArray.from_arrays(np.append(starts, len(ids)).astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays([words, *(own.column(c) for c in names[1:])], names)

    names = ["words", "lang", "toxic", "held", "part", "place"]
    rows = rows.mapInArrow(buckets, "words array<int>, lang string, toxic int, held boolean, part int, place long")
    rows = written(rows.repartition(parts, "part").sortWithinPartitions("part", "place", "words"), "labelled-words")
    counts = {(r.held, r.toxic): r["count"] for r in rows.groupBy("held", "toxic").count().collect()}
    total, toxic = sum(counts.values()), sum(n for (_, label), n in counts.items() if label)
    if toxic in (0, total):
        return toxic / total if total else 0.0
    both = {held: all((held, label) in counts for label in (0, 1)) for held in (False, True)}
    # Where one class is too rare to be on both sides, they share documents.
    net = train(rows.where(~F.col("held")) if both[False] else rows)
    langs, logits, toxic, clean = _counted_logits(rows.where("held") if both[True] else rows, net)
    # Moved so that the best cut over all languages lies at CUT.
    different, which = np.unique(logits, return_inverse=True)
    net.shift = np.log(CUT / (1 - CUT)) - best_cut(different, np.bincount(which, toxic), np.bincount(which, clean))
    for lang in set(langs):
        own = np.array([x == lang for x in langs])
        if toxic[own].sum() >= LEAST_TOXIC:
            net.thresholds[lang] = float(_sigmoid(best_cut(logits[own], toxic[own], clean[own]) + net.shift))
    return net


def _scored(batch: pa.RecordBatch, model: Network | float) -> tuple[np.ndarray, np.ndarray]:
    """Score of every row, and the threshold of its language."""
    if isinstance(model, float):
        return np.full(batch.num_rows, model), np.full(batch.num_rows, CUT)
    scores = [_sigmoid(model.logits(ids, starts)) for _, _, ids, starts in _padded(batch.column("text"))]
    limits = [model.thresholds.get(x, CUT) for x in batch.column("lang").to_pylist()]
    return np.concatenate([np.zeros(0), *scores]), np.array(limits, float)


def score(documents: DataFrame, model: Network | float) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1), ``threshold`` of its language and ``toxic``.

    Only the text decides the score. NULL and empty texts are scored as texts without
    words. Languages that the model has no threshold for, NULL among them, take ``CUT``.
    Other columns are ignored; repeated rows are scored each.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, limits = _scored(batch, shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (scores, limits, scores >= limits))], ["doc_id", "score", "threshold", "toxic"]
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, score double, threshold double, toxic boolean")


def drop_toxic(documents: DataFrame, model: Network | float) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose score is below the threshold of their language."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, limits = _scored(batch, shared.value)
            yield batch.filter(pa.array(scores < limits))

    return documents.mapInArrow(run, documents.schema)
