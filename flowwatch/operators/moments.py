"""Variances and covariances of many columns at once, with NumPy inside Spark tasks.

Every task reduces its rows to a count, the means and one matrix of summed products of deviations.
These are merged pairwise (Chan et al., 1979), so nothing is lost to large means, and a constant
column has variance 0 exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.session import ship_package


def _merged(a: tuple | None, b: tuple) -> tuple:
    if a is None:
        return b
    n, apart = a[0] + b[0], b[1] - a[1]
    return n, a[1] + apart * (b[0] / n), a[2] + b[2] + np.outer(apart, apart) * (a[0] * b[0] / n)


def column_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The columns of an Arrow batch as rows of one matrix, NULL as NaN."""
    return np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])


def missing_counts(df: DataFrame, columns: Sequence[str]) -> tuple[int, list[int]]:
    """Rows, and the NULL, NaN and infinite cells of each column."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]):
        rows, missing = 0, np.zeros(len(columns), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                rows += batch.num_rows
                missing += (~np.isfinite(column_matrix(batch))).sum(axis=1)
        yield pa.RecordBatch.from_pydict({"rows": [rows], "missing": [missing]})

    found = df.select(*columns).mapInArrow(run, "rows long, missing array<long>").collect() if columns else []
    return sum(r["rows"] for r in found), [sum(m) for m in zip(*(r["missing"] for r in found))] or [0] * len(columns)


def covariances(df: DataFrame, columns: Sequence[str], fill: dict | None = None) -> np.ndarray | None:
    """Sample covariance of every pair of columns, or None for fewer than two rows.

    `fill` holds what stands in for NULL, NaN and infinite cells of a column."""
    if not columns:
        return None
    ship_package(df.sparkSession)
    stand_in = None if fill is None else np.array([[np.nan if fill.get(c) is None else fill[c]] for c in columns], dtype=float)

    def run(batches: Iterator[pa.RecordBatch]):
        total = None
        for batch in batches:
            if batch.num_rows:
                x = column_matrix(batch)
                if stand_in is not None:
                    x = np.where(np.isfinite(x), x, stand_in)
                first = x[:, 0]
                x = x - first[:, None]
                mean = x.mean(axis=1)
                x -= mean[:, None]
                total = _merged(total, (batch.num_rows, first + mean, x @ x.T))
        if total:
            yield pa.RecordBatch.from_pydict({"n": [total[0]], "mean": [total[1]], "products": [total[2].ravel()]})

    total = None
    # One row per task, of a size that the number of columns sets.
    for r in df.select(*[F.col(c).cast("double").alias(c) for c in columns]).mapInArrow(run, "n long, mean array<double>, products array<double>").collect():
        total = _merged(total, (r["n"], np.array(r["mean"]), np.array(r["products"]).reshape(len(columns), -1)))
    return total[2] / (total[0] - 1) if total and total[0] > 1 else None
