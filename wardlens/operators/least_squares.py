"""Linear least squares in a single aggregation: only means and covariances reach the driver."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. If rank-deficient, `is_unique` is false and the fit is minimum-norm."""

    observations: int
    intercept: float
    slopes: Mapping[str, float]
    is_unique: bool
    r_squared: float | None
    """None if the label has zero variance."""

    def predict(self) -> Column:
        return linear_combination(self.intercept, self.slopes)


def linear_combination(intercept: float, slopes: Mapping[str, float]) -> Column:
    """Build an expression for the intercept plus each named column times its slope."""
    terms = [f"{float(slope)!r}D * {name}" for name, slope in slopes.items()]
    return expr(" + ".join([f"{float(intercept)!r}D", *terms]))


def fit_linear(df: DataFrame, feature_cols: Sequence[str], label_col: str) -> LinearFit:
    """Fit a linear regression with an intercept. The feature and label columns must be non-null."""
    cols = [*feature_cols, label_col]
    row_idx, col_idx = np.triu_indices(len(cols))
    means_sql = ", ".join(f"avg({name})" for name in cols)
    covariances_sql = ", ".join(
        f"covar_pop({cols[i]}, {cols[j]})" for i, j in zip(row_idx, col_idx)
    )
    moments = df.selectExpr(
        "count(*)", f"array({means_sql})", f"array({covariances_sql})"
    )
    count, means, upper_triangle = moments.first()
    if not count:
        return LinearFit(0, 0.0, dict.fromkeys(feature_cols, 0.0), False, None)

    covariance = np.zeros((len(cols), len(cols)))
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = upper_triangle
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    stddev = np.sqrt(cov_xx.diagonal())
    stddev[stddev == 0] = 1.0
    scaled_slopes, _, rank, _ = np.linalg.lstsq(
        cov_xx / np.outer(stddev, stddev), cov_xy / stddev, rcond=_RANK_TOLERANCE
    )
    slopes = scaled_slopes / stddev
    label_variance = covariance[-1, -1]
    return LinearFit(
        observations=count,
        intercept=float(means[-1] - slopes @ means[:-1]),
        slopes=dict(zip(feature_cols, slopes.tolist())),
        is_unique=bool(rank == len(feature_cols)),
        r_squared=(
            float(slopes @ cov_xy / label_variance) if label_variance > 0 else None
        ),
    )
