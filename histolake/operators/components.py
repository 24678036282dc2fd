"""Standardisation and principal component analysis (PCA) of a ``features`` array.

The scaling and the components are both derived from a covariance matrix computed in one pass, so
the scaled table is never materialised.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from enum import Enum, auto

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, sqrt, transform

from histolake.functions.columns import ColumnOrName, literal_array
from histolake.operators.blocks import lists_to_matrix, fill_non_finite
from histolake.operators.moments import column_moments


class Scaling(Enum):
    """The type of standard deviation used to scale centred features."""

    NONE = auto()
    SAMPLE = auto()
    POPULATION = auto()


@dataclass(frozen=True)
class Points:
    """A materialised table of projected rows, with statistics from the projection."""

    table: DataFrame
    key: str
    """The column that seeds each row's random draws."""
    axes: Sequence[str]
    """The coordinate columns. Each has mean 0."""
    variances: Sequence[float]
    rows: int

    def leading(self, count: int) -> "Points":
        """Return the same points restricted to the first ``count`` axes."""
        return replace(self, axes=self.axes[:count], variances=self.variances[:count])


@dataclass(frozen=True)
class Components:
    """A fitted PCA model: centring, scaling and rotation."""

    rows: int
    means: np.ndarray
    factors: np.ndarray
    """The scale factor for each centred feature; 0 for a constant feature."""
    loadings: np.ndarray
    """One unit row vector per component, largest entry positive; zeros if too few features vary."""
    variances: np.ndarray
    explained: np.ndarray
    """The explained variance ratio of each component."""

    @property
    def axes(self) -> list[str]:
        """The columns that ``project`` adds: pc1, pc2 and so on."""
        return [f"pc{index + 1}" for index in range(len(self.loadings))]

    def standardised(self) -> Column:
        """Return the centred and scaled ``features``."""
        return rescale_vector("features", self.means, self.factors)

    def length(self) -> Column:
        """Return the Euclidean norm of a projected row."""
        return sqrt(squared_distance(self.axes, np.zeros(len(self.axes))))

    def project(self, df: DataFrame, features: ColumnOrName = "features") -> DataFrame:
        """Add or replace one column per component, treating missing or non-finite values as 0."""
        means = self.means
        weights = self.loadings * self.factors
        axes = self.axes

        @arrow_udf(", ".join(f"{axis} double" for axis in axes))
        def project_vectors(vectors: pa.Array) -> pa.Array:
            centred = fill_non_finite(lists_to_matrix(vectors, len(means))) - means
            # Unlike a BLAS product, summing feature by feature gives bit-identical results for
            # equal rows in any batch on any machine. Ties at a threshold depend on this.
            projected = np.zeros((len(weights), len(centred)))
            for weight, feature in zip(weights.T, np.ascontiguousarray(centred.T)):
                projected += np.multiply.outer(weight, feature)
            return pa.StructArray.from_arrays(list(projected), axes)

        projected_df = df.withColumn("_point", project_vectors(features)).drop(*axes)
        return projected_df.select("*", "_point.*").drop("_point")

    def to_document(self) -> dict:
        """Return the fitted parameters as a JSON-serialisable dict."""
        return {
            field.name: np.asarray(getattr(self, field.name)).tolist()
            for field in fields(self)
        }

    @classmethod
    def from_document(cls, document: dict) -> "Components":
        """Restore a model from the output of ``to_document``."""
        arrays = {
            name: np.array(value) for name, value in document.items() if name != "rows"
        }
        return cls(rows=document["rows"], **arrays)


def fit_components(
    vectors_df: DataFrame, width: int, count: int, scaling: Scaling
) -> Components:
    """Fit the first ``count`` principal components of ``width`` features, zero-filling missing values."""
    moments = column_moments(vectors_df, width, zero_fill=True)
    num_rows = int(moments.rows[0, 0]) if width else vectors_df.count()
    sum_squares = np.diag(moments.squares)
    non_constant = np.flatnonzero(sum_squares > 0)

    factors = np.zeros(width)
    if scaling is Scaling.NONE:
        factors[non_constant] = 1.0
    else:
        degrees_of_freedom = num_rows - 1 if scaling is Scaling.SAMPLE else num_rows
        factors[non_constant] = np.sqrt(degrees_of_freedom / sum_squares[non_constant])

    covariance = (moments.products * np.outer(factors, factors))[
        np.ix_(non_constant, non_constant)
    ] / num_rows
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    loadings = np.zeros((count, width))
    variances = np.zeros(count)
    for component in range(min(count, len(non_constant))):
        axis = eigenvectors[:, -1 - component]
        loadings[component, non_constant] = axis * np.sign(axis[np.abs(axis).argmax()])
        variances[component] = max(eigenvalues[-1 - component], 0.0)
    explained = variances / (np.trace(covariance) or 1.0)
    return Components(
        num_rows, np.diag(moments.means), factors, loadings, variances, explained
    )


def rescale_vector(
    vector: ColumnOrName, origins: Sequence[float], factors: Sequence[float]
) -> Column:
    """Apply (element - origin) * factor to an array. A zero factor gives 0, never -0."""
    origin = literal_array(origins, "double")
    factor = literal_array(factors, "double")
    return transform(vector, lambda element, i: (element - origin[i]) * factor[i] + 0.0)


def squared_distance(axes: Sequence[str], centre: Sequence[float]) -> Column:
    """Return a row's squared Euclidean distance from a fixed point."""
    diffs = [col(axis) - float(coordinate) for axis, coordinate in zip(axes, centre)]
    return sum(diff * diff for diff in diffs)
