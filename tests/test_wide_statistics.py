"""Statistics of many columns at once against NumPy, on made-up numbers."""

import numpy as np
import pytest

from flowwatch.operators import cleaning, medians, moments, profile


def _table(spark, x):
    names = [f"c{i}" for i in range(x.shape[1])]
    return names, spark.createDataFrame([[None if v == -7.5 else float(v) for v in row] for row in x], ", ".join(f"{n} double" for n in names)).repartition(3)


@pytest.mark.parametrize("few", [3, 20_000])
@pytest.mark.parametrize("n", [1, 2, 601, 1000])
def test_medians_are_exact(spark, monkeypatch, n, few):
    monkeypatch.setattr(medians, "FEW", few)
    rng = np.random.default_rng(n)
    x = np.stack([rng.normal(0, 1, n), rng.integers(0, 3, n) * 1.0, np.zeros(n), -rng.random(n) * 1e-300, 1e9 + rng.random(n),
                  rng.choice([-0.0, 0.0, 5.0, -np.inf, np.nan, -7.5], n), np.full(n, np.nan)], axis=1)
    names, df = _table(spark, x)
    got = medians.exact_medians(df, names)
    for name, column in zip(names, x.T):
        finite = column[np.isfinite(column) & (column != -7.5)]
        assert (name in got) == bool(len(finite))
        if len(finite):
            assert got[name] == (pytest.approx(np.median(finite), rel=1e-15), len(finite))


def test_covariances_are_those_of_the_filled_columns(spark):
    rng = np.random.default_rng(3)
    x = np.stack([1e6 + rng.random(500), rng.normal(0, 1, 500), np.full(500, 0.1), rng.choice([np.nan, -7.5, np.inf, 2.0, 3.0], 500)], axis=1)
    names, df = _table(spark, x)
    got = moments.covariances(df, names, fill={"c3": 2.5})
    filled = np.where(np.isfinite(x) & (x != -7.5), x, 2.5)
    assert np.allclose(got, np.cov(filled.T - filled[:1].T), rtol=1e-6, atol=1e-12) and not got[2].any()
    assert moments.covariances(df.limit(1), names) is None
    rates = {r["feature"]: r["missing"] for r in cleaning.missing_rates(df, names).collect()}
    assert rates == dict(zip(names, [0, 0, 0, int((filled != x).sum())]))


def test_correlation_of_a_constant_column_is_null(spark):
    names, df = _table(spark, np.array([[1.0, 0.1, 2.0], [2.0, 0.1, 4.0], [3.0, 0.1, 6.0]]))
    cells = {(r["feature_a"], r["feature_b"]): r["r"] for r in profile.correlation_matrix(df, names).collect()}
    assert cells["c0", "c2"] == pytest.approx(1.0) and cells["c0", "c0"] == 1.0
    assert {v for k, v in cells.items() if "c1" in k} == {None}
