"""Distance of each row from the usual joint behaviour of its group (squared Mahalanobis distance)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

RIDGE = 0.001


def _merged(a: tuple, b: tuple) -> tuple:
    """Number of rows, means and scatter around them of two sets of rows together."""
    n = a[0] + b[0]
    apart = b[1] - a[1]
    return n, a[1] + apart * (b[0] / n), a[2] + b[2] + np.outer(apart, apart) * (a[0] * b[0] / n)


def _moments(X: np.ndarray) -> tuple:
    centred = X - X.mean(axis=0)
    return len(X), X.mean(axis=0), centred.T @ centred


def fit_covariances(df: DataFrame, group: str, features: list[str], ridge: float = RIDGE) -> DataFrame:
    """One row per group: ``_mean`` and ``_whitening``, which turns a row's deviations into
    independent ones of size 1.

    Each task sums up the rows of each group where they are; only these sums are shuffled.
    """
    key = df.schema[group]
    sums = T.StructType([key, *T.StructType.fromDDL("n long, mean array<double>, scatter array<double>")])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict = {}
        for pdf in batches:
            X = pdf[features].to_numpy(dtype=np.float64)
            for name, own in pdf.groupby(group, sort=False).indices.items():
                found[name] = _merged(found[name], _moments(X[own])) if name in found else _moments(X[own])
        yield pd.DataFrame([(k, n, m, s.ravel()) for k, (n, m, s) in found.items()], columns=sums.names)

    def whole(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.assign(_order=[tuple(m) for m in pdf["mean"]]).sort_values(["n", "_order"])
        parts = [(n, np.array(m), np.array(s).reshape(len(m), -1)) for n, m, s in zip(pdf["n"], pdf["mean"], pdf["scatter"])]
        n, mean, scatter = parts[0]
        for part in parts[1:]:
            n, mean, scatter = _merged((n, mean, scatter), part)
        covariance = scatter / max(n - 1, 1) + ridge * np.eye(len(mean))
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))
        return pd.DataFrame({group: [pdf[group].iloc[0]], "_mean": [mean], "_whitening": [list(whitening)]})

    fitted = T.StructType([key, *T.StructType.fromDDL("_mean array<double>, _whitening array<array<double>>")])
    return df.select(group, *features).mapInPandas(partial, sums).groupBy(group).applyInPandas(whole, fitted)


def _squared_distances(X: np.ndarray, mean: np.ndarray, whitening: np.ndarray) -> np.ndarray:
    """Squared length of each column's whitened deviation.

    Terms are added one after the other and not as a matrix product, whose rounding
    depends on a row's place: equal rows get equal distances.
    """
    apart, total = X - mean[:, None], np.zeros(X.shape[1])
    for weights in whitening:
        independent = np.zeros(X.shape[1])
        for i in np.flatnonzero(weights):
            independent += weights[i] * apart[i]
        total += independent * independent
    return total


def covariance_scores(df: DataFrame, group: str, features: list[str], ridge: float = RIDGE) -> DataFrame:
    """``df`` with ``score``, the squared distance of its row from the group's mean.

    ``features`` are finite doubles and ``group`` is never null. ``ridge`` is added to each
    variance, so constant features are allowed. Equal rows get equal scores. What is fitted, a
    small matrix per group, passes through Spark's driver.
    """
    fitted = {
        name: (np.array(mean), np.array(whitening))
        for name, mean, whitening in fit_covariances(df, group, features, ridge).select(group, "_mean", "_whitening").collect()
    }
    schema = T.StructType([*df.schema.fields, T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            X = np.array([batch.column(c).to_numpy() for c in features]).reshape(len(features), -1)
            scores = np.zeros(batch.num_rows)
            names = batch.column(group).to_pandas()
            for name, own in names.groupby(names, sort=False).indices.items():
                scores[own] = _squared_distances(X[:, own], *fitted[name])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return df.mapInArrow(score, schema)
