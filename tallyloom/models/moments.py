"""Means and centred cross products: the sufficient statistics for fitting linear models to a table of any size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from tallyloom.functions.missing import quoted
from tallyloom.operators.columns import drop_missing


@dataclass(frozen=True)
class Moments:
    """The ``count``, ``mean`` and ``scatter`` matrix (sums of centred products) of the columns in ``names``."""

    names: tuple[str, ...]
    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, cols: Sequence[str]) -> "Moments":
        """Compute the moments of ``cols`` in a single pass, skipping rows with missing values.

        Values are shifted by the first row before aggregation. This avoids losing precision to large offsets, and
        gives a constant column a scatter of exactly 0.
        """
        valid_df = drop_missing(df.select(*cols))
        n_cols = len(cols)
        shift = valid_df.first()
        if shift is None:
            return cls(tuple(cols), 0, np.zeros(n_cols), np.zeros((n_cols, n_cols)))
        shifted = valid_df.selectExpr(
            *[
                f"{quoted(col)} - {float(shift[i])!r}D AS c{i}"
                for i, col in enumerate(cols)
            ]
        )
        upper_idx = np.triu_indices(n_cols)
        count, sums, products = shifted.selectExpr(
            "count(*)",
            f"array({', '.join(f'sum(c{i})' for i in range(n_cols))})",
            f"array({', '.join(f'sum(c{i} * c{j})' for i, j in zip(*upper_idx))})",
        ).first()
        scatter = np.empty((n_cols, n_cols))
        scatter[upper_idx] = scatter.T[upper_idx] = products
        mean = np.array(shift, dtype=float) + np.array(sums) / count
        return cls(tuple(cols), count, mean, scatter - np.outer(sums, sums) / count)

    def select(self, cols: Sequence[str]) -> "Moments":
        """Return the moments of a subset of the columns, over the same rows."""
        indices = [self.names.index(col) for col in cols]
        return Moments(
            tuple(cols),
            self.count,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    def standardized(self, cols: Sequence[str]) -> "Moments":
        """Return the moments with ``cols`` scaled to zero mean and unit population standard deviation.

        Constant columns become 0.
        """
        selected = np.isin(self.names, cols)
        std = np.sqrt(self.scatter.diagonal() / max(self.count, 1))
        scale = np.where(selected & (std > 0), std, 1.0)
        return replace(
            self,
            mean=np.where(selected, 0.0, self.mean),
            scatter=self.scatter / np.outer(scale, scale),
        )

    def correlation(self, col_a: str, col_b: str) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        (s_aa, s_ab), (_, s_bb) = self.select([col_a, col_b]).scatter
        return (
            float(np.clip(s_ab / np.sqrt(s_aa * s_bb), -1, 1))
            if s_aa > 0 and s_bb > 0
            else None
        )
