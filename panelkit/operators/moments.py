"""Linear models from sums of products, one set per group of rows.

One scan gives the sums for every season. Any model over any of the columns, with
any season left out, then needs only additions of small matrices, so
cross-validation and the choice of predictors cost no further scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUMS = "part string, place int, total double"


class Scale(NamedTuple):
    """Where a column's values lie; a missing one counts as the mean."""
    mean: float
    deviation: float

    def of(self, column: str) -> Column:
        x = known(column)
        return F.coalesce((x - self.mean) / self.deviation, F.lit(0.0))


class Moments(NamedTuple):
    """Sums of products per group, over 1 and the scaled columns in order."""
    scales: dict[str, Scale]
    groups: dict[str, np.ndarray]

    @property
    def total(self) -> np.ndarray:
        return sum(self.groups.values())

    def without(self, columns: Sequence[str]) -> "Moments":
        left = [0, *(i + 1 for i, c in enumerate(self.scales) if c not in columns)]
        return Moments({c: s for c, s in self.scales.items() if c not in columns},
                       {g: m[np.ix_(left, left)] for g, m in self.groups.items()})


def known(column: str) -> Column:
    """A column's finite numbers as doubles, the rest as null."""
    x = F.col(column).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x)


def _scale(mean: float, deviation: float) -> Scale:
    """A deviation that is no more than rounding is none."""
    return Scale(mean, deviation if deviation > 1e-12 * abs(mean) else 1.0)


def _products(columns: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            groups = np.array(batch.column(0).to_pylist(), dtype=object)
            x = np.column_stack([np.ones(len(groups)), *(batch.column(i + 1).to_numpy() for i in range(columns))])
            for g in set(groups):
                rows = x[groups == g]
                sums[g] = sums.get(g, 0) + rows.T @ rows
        for g, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([g] * total.size, pa.string()), pa.array(range(total.size), pa.int32()), pa.array(total.ravel())],
                names=["part", "place", "total"])

    return run


def moments(df: DataFrame, columns: Sequence[str], group: str) -> Moments:
    """The sums of products of ``columns`` for every value of ``group``.

    Columns are centred and scaled first, so that no digits are lost. A column
    without two different numbers is left as it is, about its mean. What reaches the
    driver has the size of groups times columns squared."""
    found = df.agg(*[f(known(c)) for c in columns for f in (F.avg, F.stddev_pop)]).first()
    scales = {c: _scale(found[2 * i] or 0.0, found[2 * i + 1] or 0.0) for i, c in enumerate(columns)}
    rows = df.select(F.col(group).cast("string").alias("part"), *[s.of(c).alias(f"c{i}") for i, (c, s) in enumerate(scales.items())])
    sums = rows.mapInArrow(_products(len(scales)), _SUMS).groupBy("part", "place").agg(F.sum("total").alias("total"))
    size, groups = len(scales) + 1, {}
    for r in sums.collect():
        groups.setdefault(r.part, np.zeros(size * size))[r.place] = r.total
    return Moments(scales, {g: m.reshape(size, size) for g, m in groups.items()})


def fit(sums: np.ndarray, penalty: float = 0.0) -> np.ndarray:
    """Intercept and coefficients that predict the last column from the others,
    by least squares. ``penalty`` per row draws the coefficients towards 0; without
    one, a minimiser that is not unique is an error."""
    inner, outer = sums[:-1, :-1], sums[:-1, -1]
    if not penalty and np.linalg.matrix_rank(inner, hermitian=True) < len(inner):
        raise ValueError("least-squares minimiser is not unique: predictors are collinear or too few rows")
    return np.linalg.solve(inner + np.diag([0.0] + [penalty * sums[0, 0]] * (len(inner) - 1)), outer)


def squared_error(sums: np.ndarray, coefficients: np.ndarray) -> float:
    """Sum of squared differences between the last column and its prediction."""
    weights = np.append(-coefficients, 1.0)
    return max(0.0, float(weights @ sums @ weights))


def left_out_rmse(found: Moments, penalty: float = 0.0) -> float:
    """Error of predictions for each group by the model of all other groups: the
    root of the mean square over all rows, in units of the last column."""
    total = found.total
    error = sum(squared_error(m, fit(total - m, penalty)) for m in found.groups.values())
    return float(np.sqrt(error / total[0, 0])) * list(found.scales.values())[-1].deviation
