"""Quality scores from a kernel classifier over document statistics.

Random Fourier features of the standardised statistics approximate a Gaussian kernel. Each
partition sums its part of the normal equations, whose ridge solution scores a document; isotonic
regression on labelled documents kept apart for it turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.texts import fold, id_and_text, labelled_sample, map_batches, saved

# Labelled documents the classifier is fitted on, at most, and the partitions that sum them up.
MOST_LABELLED, PARTITIONS = 40_000, 8
# The fold of documents whose labels are never used.
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.7
FEATURES, RIDGE, SEED = 384, 1.0, 11
# One labelled document in so many calibrates the scores instead of fitting them.
CALIBRATING = 3

_SIGNS = b".,;:!?'\"-_()[]{}<>/\\|#$%&*+=@~^`"


def statistics(text: bytes) -> np.ndarray:
    """Shares of kinds of characters, words and lines, and the size of a text on a log scale."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(1, len(text))
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    distinct = set(words)
    again = sum(map(bytes.__eq__, words, words[1:]))
    plain = [counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[32], counts[10], counts[128:].sum()]
    return np.array([np.log1p(len(text)), np.log1p(len(words)), *(c / size for c in plain),
                     *np.sqrt(counts[list(_SIGNS)] / size), len(distinct) / n, again / n,
                     np.log1p(len(text) / n), np.log1p(max(map(len, distinct), default=0)), np.log1p(len(lines)),
                     len(set(lines)) / len(lines), np.log1p(n / len(lines))], np.float32)


N_STATISTICS = len(statistics(b""))


class QualityModel(NamedTuple):
    """Scaling of the statistics, ridge weights, and the calibration as a rising broken line."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray


def _fourier(x: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Features whose inner products approximate a Gaussian kernel, and a constant."""
    rng = np.random.default_rng(SEED)
    directions = rng.normal(size=(N_STATISTICS, FEATURES)) / np.sqrt(N_STATISTICS)
    shifts = rng.uniform(0, 2 * np.pi, FEATURES)
    scaled = np.clip((x - centre) / spread, -8, 8)
    return np.column_stack([np.cos(scaled @ directions + shifts) * np.sqrt(2 / FEATURES), np.ones(len(x))])


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean score and mean label of the blocks of the best rising fit, by pooling adjacent violators."""
    blocks: list[list[float]] = []  # sum of labels, sum of scores, rows
    order = np.argsort(x, kind="stable")
    for score, label in zip(x[order].tolist(), y[order].tolist()):
        blocks.append([label, score, 1.0])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][2] >= blocks[-1][0] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[1] / b[2] for b in blocks]), np.array([b[0] / b[2] for b in blocks])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, statistics) of every document; null texts count as empty."""

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.concatenate([statistics(t.as_py() or b"") for t in batch.column(1)])
        return pa.record_batch({"doc_id": batch.column(0), "statistics": pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, N_STATISTICS, dtype=np.int32), pa.array(values))})

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(id_and_text(docs, id_col, text_col), each, f"doc_id {kind}, statistics array<float>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS).astype(np.float64)


def _summed(rows: DataFrame, part) -> np.ndarray:
    """Sum over partitions of an array that a function makes of (statistics, labels)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(b.column(0)), b.column(1).to_numpy(zero_copy_only=False)) for b in batches if b.num_rows)
        if not isinstance(total, int):
            yield pa.record_batch({"part": pa.array([total.tobytes()], pa.binary())})

    parts = rows.select("statistics", "label").mapInArrow(run, "part binary").collect()
    return sum(np.frombuffer(p["part"]) for p in parts)


def fit_quality(stats: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel | None:
    """A model from labelled documents outside the held-out fold, None without labels of both kinds.

    At most MOST_LABELLED documents are used, dealt to a fixed number of partitions, so that what
    reaches the driver is bounded.
    """
    chosen = labelled_sample(stats, labels, label, FOLDS, HELD_OUT, MOST_LABELLED)
    rows = saved(stats.join(F.broadcast(chosen), "doc_id")
                 .withColumn("calibrates", F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.lit(CALIBRATING)) == 0)
                 .repartition(PARTITIONS))
    fitting, calibrating = rows.where("NOT calibrates"), rows.where("calibrates")
    if min(part.select("label").distinct().count() for part in (fitting, calibrating)) < 2:
        return None
    moments = _summed(fitting, lambda x, y: np.concatenate([[len(x)], x.sum(axis=0), (x ** 2).sum(axis=0)]))
    n, total, squares = moments[0], moments[1:N_STATISTICS + 1], moments[N_STATISTICS + 1:]
    centre = total / n
    spread = np.sqrt(np.maximum(squares / n - centre ** 2, 0)) + 1e-6

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = _fourier(x, centre, spread)
        return np.column_stack([z.T @ z, z.T @ y]).ravel()

    normal = _summed(fitting, equations).reshape(FEATURES + 1, FEATURES + 2)
    weights = np.linalg.solve(normal[:, :-1] + RIDGE * 1e-2 * np.eye(FEATURES + 1), normal[:, -1])
    held = calibrating.select("statistics", "label").toArrow().combine_chunks()
    raw = _fourier(_matrix(held.column(0).combine_chunks()), centre, spread) @ weights
    return QualityModel(centre, spread, weights, *isotonic(raw, held.column(1).to_numpy()))


def score_quality(stats: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, held_out, score) from document statistics; without a model every score is one half.

    Scores lie between 0 and 1, higher for better documents.
    """

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        if model is None:
            scores = np.full(batch.num_rows, 0.5)
        else:
            raw = _fourier(_matrix(batch.column(1)), model.centre, model.spread) @ model.weights
            scores = np.interp(raw, model.raw, model.probability)
        return pa.record_batch({"doc_id": batch.column(0), "held_out": batch.column(2), "score": pa.array(scores, pa.float64())})

    kind = stats.schema["doc_id"].dataType.simpleString()
    return map_batches(stats.select("doc_id", "statistics", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out")), each,
                       f"doc_id {kind}, held_out boolean, score double")
