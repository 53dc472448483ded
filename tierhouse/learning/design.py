"""Encode a regression design matrix as a DataFrame and aggregate loss derivatives in Spark."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.literals import json_literal
from tierhouse.functions.names import column, columns
from tierhouse.learning.newton import Derivatives, SparseMatrix
from tierhouse.runtime import collect_bounded, create_local_dataframe

_NO_TERM = -1


class FitLimits(NamedTuple):
    """Limits on what a fit collects to the driver. Exceeding one raises instead of dropping data.

    Attributes:
        max_terms: Maximum number of model weights. A column with more values is not categorical.
        max_entries: Maximum number of (term, term) or (duration, term) pairs that share a row.
        max_durations: Maximum number of distinct durations, in whole periods like months or days.
    """

    max_terms: int = 1_000_000
    max_entries: int = 10_000_000
    max_durations: int = 50_000


DEFAULT_FIT_LIMITS = FitLimits()


class Term(NamedTuple):
    """A design matrix column, which corresponds to one model weight.

    Attributes:
        column: The input column.
        level: The category level of an indicator term, or None for a numeric column.
        support: The number of source rows in which the term is nonzero.
    """

    column: str
    level: str | None
    support: int

    @property
    def name(self) -> str:
        """The column name, or ``<column>=<level>`` for an indicator."""
        return self.column if self.level is None else f"{self.column}={self.level}"


@dataclass(frozen=True)
class DesignMatrixSpec:
    """A model's terms: numeric columns, then an indicator per category level, most frequent first.

    Each input column maps to one *slot*. In the encoded rows, ``term_<slot>`` holds the term
    index (null for a null category) and ``x_<slot>`` holds the term's value.

    Attributes:
        numeric: The numeric columns.
        categorical: The categorical columns.
        terms: The terms, in index order.
        max_entries: Maximum number of matrix entries collected to the driver per pass.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    terms: tuple[Term, ...]
    max_entries: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        weight_col: str,
        limits: FitLimits,
    ) -> DesignMatrixSpec:
        """Infer the terms from rows that each represent ``weight_col`` source rows."""

        def build_cell(name: str, level: Column, value: Column) -> Column:
            return F.struct(
                F.lit(name).alias("column"), level.alias("level"), value.alias("x")
            )

        cells = [
            build_cell(name, F.lit(None).cast("string"), column(name))
            for name in numeric
        ]
        cells += [build_cell(name, column(name), F.lit(1.0)) for name in categorical]
        support_df = (
            df.select(column(weight_col), F.inline(F.array(*cells)))
            .filter(F.col("column").isin(*numeric) | F.col("level").isNotNull())
            .groupBy("column", "level")
            .agg(
                F.sum(F.when(F.col("x") != 0, column(weight_col)).otherwise(0)).alias(
                    "support"
                )
            )
        )
        support_table = collect_bounded(support_df, limits.max_terms, "terms")
        terms = [Term(**row) for row in support_table.to_pylist()]
        terms.sort(key=lambda term: (term.level is not None, -term.support, term.name))
        return cls(tuple(numeric), tuple(categorical), tuple(terms), limits.max_entries)

    @property
    def slots(self) -> range:
        """The slot indices, one per input column."""
        return range(len(self.numeric) + len(self.categorical))

    def encode(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns plus the term index and value of each slot."""
        for slot, name in enumerate(self.numeric):
            ((_, term_index),) = self._numbered_levels(name)
            df = df.withColumns(
                {f"term_{slot}": F.lit(term_index), f"x_{slot}": column(name)}
            )
        for slot, name in enumerate(self.categorical, start=len(self.numeric)):
            levels = self._numbered_levels(name)
            lookup_df = create_local_dataframe(
                df.sparkSession, levels, f"_level string, term_{slot} int"
            )
            df = df.join(lookup_df, column(name) == F.col("_level"), "left").drop(
                "_level"
            )
            df = df.withColumn(f"x_{slot}", F.lit(1.0))
        encoded_cols = [
            f"{prefix}_{slot}" for slot in self.slots for prefix in ("term", "x")
        ]
        return df.select(*columns(keep), *encoded_cols)

    def with_margin(self, encoded_df: DataFrame, weights: np.ndarray) -> DataFrame:
        """Add ``margin``, each row's weighted sum of terms."""
        products = (
            f"coalesce(get(_weights, term_{slot}) * x_{slot}, 0)" for slot in self.slots
        )
        weighted_df = encoded_df.withColumn(
            "_weights", json_literal(weights.tolist(), "array<double>")
        )
        return weighted_df.withColumn("margin", F.expr(" + ".join(products))).drop(
            "_weights"
        )

    def derivatives(self, df: DataFrame, scale: float) -> Derivatives:
        """Compute the loss, gradient and Hessian from per-row ``loss``, ``slope`` and ``curvature``.

        ``slope`` and ``curvature`` are derivatives of the loss with respect to the margin. A single
        aggregation computes all three results as sparse matrix entries: the loss has no term
        index, a gradient entry has one and a Hessian entry has two.
        """
        no_term = str(_NO_TERM)
        entries = [(no_term, no_term, "loss")]
        entries += [
            (f"term_{slot}", no_term, f"slope * x_{slot}") for slot in self.slots
        ]
        entries += [
            (f"term_{slot_i}", f"term_{slot_j}", f"curvature * x_{slot_i} * x_{slot_j}")
            for slot_i, slot_j in combinations_with_replacement(self.slots, 2)
        ]
        num_terms = len(self.terms)
        i, j, totals = self._sum_entries(df, [], entries)
        totals = totals * scale

        is_gradient = (i >= 0) & (j == _NO_TERM)
        is_diag = (i >= 0) & (i == j)
        is_off_diag = (j >= 0) & (i != j)
        diag = np.bincount(i[is_diag], totals[is_diag], num_terms)
        off_diag = SparseMatrix(
            i[is_off_diag], j[is_off_diag], totals[is_off_diag], (num_terms, num_terms)
        )
        return Derivatives(
            loss=totals[i == _NO_TERM].sum(),
            gradient=np.bincount(i[is_gradient], totals[is_gradient], num_terms),
            curvature=lambda x: diag * x
            + off_diag.times(x)
            + off_diag.transposed().times(x),
            scales=diag,
        )

    def sums_by(
        self, df: DataFrame, group_col: str, num_groups: int, weight_col: str
    ) -> tuple[np.ndarray, SparseMatrix]:
        """Return the total weight and each term's weighted sum per zero-based ``group_col``."""
        entries = [
            (group_col, f"term_{slot}", f"{weight_col} * x_{slot}")
            for slot in self.slots
        ]
        i, j, totals = self._sum_entries(
            df, [group_col], [*entries, (group_col, str(_NO_TERM), weight_col)]
        )
        is_term = j != _NO_TERM
        term_sums = SparseMatrix(
            i[is_term], j[is_term], totals[is_term], (num_groups, len(self.terms))
        )
        return np.bincount(i[~is_term], totals[~is_term], num_groups), term_sums

    def _numbered_levels(self, name: str) -> list[tuple[str | None, int]]:
        return [
            (term.level, index)
            for index, term in enumerate(self.terms)
            if term.column == name
        ]

    def _sum_entries(
        self,
        df: DataFrame,
        extra_group_cols: Sequence[str],
        entries: Sequence[tuple[str, str, str]],
    ) -> list[np.ndarray]:
        """Aggregate ``(i, j, value)`` SQL expressions into arrays of ``i``, ``j`` and totals.

        Rows with the same terms are pre-aggregated, so only their sums are exploded into entries.
        """
        sums_sql = ", ".join(
            f"named_struct('i', {i}, 'j', {j}, 'total', sum({value}))"
            for i, j, value in entries
        )
        matrix_df = (
            df.groupBy(*extra_group_cols, *[f"term_{slot}" for slot in self.slots])
            .agg(F.expr(f"array({sums_sql})").alias("entries"))
            .select(F.inline("entries"))
            .filter("i IS NOT NULL AND j IS NOT NULL")
            .groupBy("i", "j")
            .agg(F.sum("total"))
        )
        matrix_table = collect_bounded(matrix_df, self.max_entries, "matrix entries")
        return [values.to_numpy() for values in matrix_table.columns]
