"""Exact medians of many columns at once, without holding a column's values anywhere.

Each pass over the rows cuts the range in which a column's median lies into bins, and counts them with
the smallest and largest value in each. The next pass looks only into the bin that holds the median. A few
passes find it, whatever the values are, since a bin of one repeated value needs no further look.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.operators.moments import column_matrix
from flowwatch.session import ship_package

# Bins of a later pass, as a power of two.
BIN_BITS = 10
# So few values are told apart at once.
FEW = 20_000
# Rows that a task sorts together.
BLOCK_ROWS = 100_000


def _as_keys(x: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of the finite numbers x, 0.0 and -0.0 being equal."""
    bits = (x + 0.0).view(np.int64)
    return bits ^ ((bits >> 63) & np.int64(2 ** 63 - 1))


def _as_number(key: int) -> float:
    bits = np.array([key], dtype=np.int64)
    return float((bits ^ ((bits >> 63) & np.int64(2 ** 63 - 1))).view(np.float64)[0])


def _counted(df: DataFrame, ranges: dict[str, tuple[int, int, int]]) -> dict[str, list]:
    """Per column the filled bins in order: values, smallest and largest key.

    `ranges` has for each column the smallest and largest key to look at, and the width of a bin in bits."""
    columns = list(ranges)

    def bins(blocks: list[np.ndarray]) -> pa.RecordBatch:
        out = []
        for i, row in enumerate(np.concatenate(blocks, axis=1)):
            low, high, width = ranges[columns[i]]
            keys = _as_keys(row[np.isfinite(row)])
            keys = np.sort(keys[(keys >= low) & (keys <= high)])
            if len(keys):
                place = (keys.view(np.uint64) - np.array([low]).view(np.uint64)) >> np.uint64(width)
                ends = np.append(np.flatnonzero(np.diff(place)), len(keys) - 1)
                starts = np.append(0, ends[:-1] + 1)
                out.append((np.full(len(ends), i), place[ends].view(np.int64), ends - starts + 1, keys[starts], keys[ends]))
        parts = [np.concatenate(p) for p in zip(*out)] or [np.zeros(0, dtype=np.int64)] * 5
        return pa.RecordBatch.from_arrays([pa.array(p) for p in parts], names=["column", "bin", "n", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]):
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(column_matrix(batch))
            if sum(b.shape[1] for b in held) >= BLOCK_ROWS:
                yield bins(held)
                held = []
        if held:
            yield bins(held)

    found = (df.select(*columns).mapInArrow(run, "column long, bin long, n long, low long, high long")
             .groupBy("column", "bin").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")))
    out: dict[str, list] = {c: [] for c in columns}
    # Bins don't overlap, so their smallest keys put them in order.
    for r in sorted(found.collect(), key=lambda r: r["low"]):
        out[columns[r["column"]]].append((r["n"], r["low"], r["high"]))
    return out


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, int]]:
    """Median and count of the finite values of each column that has any.

    For an even count it is the mean of the two middle values."""
    ship_package(df.sparkSession)
    sizes: dict[str, int] = {}
    before = dict.fromkeys(columns, 0)
    medians: dict[str, float] = {}
    ranges = {c: (-2 ** 63, 2 ** 63 - 1, 48) for c in columns}
    while ranges:
        further = {}
        for c, bins in _counted(df, ranges).items():
            if not bins:
                continue
            n = sizes.setdefault(c, sum(b[0] for b in bins))
            middle: list[int] = []
            for count, low, high in bins:
                for rank in range((n - 1) // 2, n // 2 + 1):
                    at = rank - before[c]
                    if not 0 <= at < count:
                        continue
                    if low == high or at in (0, count - 1):
                        middle.append(high if at else low)
                    else:
                        further[c] = (low, high, 0 if count <= FEW else max(0, (high - low).bit_length() - BIN_BITS))
                if c in further:
                    break
                before[c] += count
            if c not in further:
                a, b = _as_number(middle[0]), _as_number(middle[-1])
                medians[c] = a + (b - a) * 0.5 if a != b else a
        ranges = further
    return {c: (medians[c], sizes[c]) for c in columns if c in medians}
