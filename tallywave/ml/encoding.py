"""Feature encoding based on statistics computed from the training data only.

An encoder is a list of feature transforms. Fitting profiles all their columns together, regardless of column
count, and generates one SQL expression per model input. Encoding is therefore a single projection without joins.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.functions.sqltext import number, quote
from tallywave.ml.base import SavableModel
from tallywave.operators.describe import describe_columns, melt
from tallywave.runtime import collect_bounded, run_concurrently

MAX_LEVELS = 100_000


class EncodedInput(NamedTuple):
    """A model input with its source feature and the SQL expression that computes it."""

    name: str
    parent: str
    sql: str


@dataclass
class CategoricalStats:
    """Training row counts and label sums per level of a categorical column. Nulls are keyed by None."""

    rows: dict[float | None, int] = field(default_factory=dict)
    positives: dict[float | None, float] = field(default_factory=dict)

    @property
    def n_null(self) -> int:
        return self.rows.get(None, 0)

    @property
    def ascending(self) -> list[float]:
        return sorted(level for level in self.rows if level is not None)

    @property
    def mode(self) -> float | None:
        """The most frequent level, with ties broken by the smallest value."""
        return max(self.ascending, key=self.rows.get, default=None)

    @property
    def median(self) -> float | None:
        levels = self.ascending
        if not levels:
            return None
        cum_counts = list(accumulate(self.rows[level] for level in levels))
        return (
            sum(
                levels[bisect_right(cum_counts, mid)]
                for mid in ((cum_counts[-1] - 1) // 2, cum_counts[-1] // 2)
            )
            / 2
        )


class ContinuousStats(NamedTuple):
    """Training statistics for a continuous column, computed over its non-null values."""

    n_null: int = 0
    n_values: int = 0
    mean: float | None = None
    variance: float | None = None
    median: float | None = None


def _fill_null_sql(column: str, value: float | None) -> str:
    return f"coalesce(double({quote(column)}), {number(value)})"


def _level_index_sql(value_sql: str, levels: Sequence[float]) -> str:
    """Build SQL for the 1-based index of `value_sql` in `levels`, or 0 if it is null or not found."""
    return f"int(coalesce(array_position(array({', '.join(map(number, levels or [None]))}), {value_sql}), 0))"


@dataclass(frozen=True)
class ModeImputer:
    """Imputes nulls in a binary or categorical column with the mode."""

    column: str
    dtype: str = "int"

    def inputs(self, stats: CategoricalStats) -> list[EncodedInput]:
        return [
            EncodedInput(
                self.column,
                self.column,
                f"{self.dtype}({_fill_null_sql(self.column, stats.mode)})",
            )
        ]


@dataclass(frozen=True)
class MedianImputer:
    """Treats a binary or categorical column as numeric and imputes nulls with the median."""

    column: str

    def inputs(self, stats: CategoricalStats) -> list[EncodedInput]:
        return [
            EncodedInput(
                self.column, self.column, _fill_null_sql(self.column, stats.median)
            )
        ]


@dataclass(frozen=True)
class ContinuousEncoder:
    """Imputes nulls in a continuous column with the exact median, then optionally standardises it."""

    column: str
    name: str
    standardized: bool = False

    def inputs(self, stats: ContinuousStats) -> list[EncodedInput]:
        sql = _fill_null_sql(self.column, stats.median)
        if self.standardized and not stats.n_values:
            sql = number(None)
        elif self.standardized:
            # Imputation sets a known fraction of rows to the median, so the imputed moments need no second pass.
            non_null_frac = stats.n_values / (stats.n_values + stats.n_null)
            shift = stats.mean - stats.median if stats.variance else 0.0
            stddev = math.sqrt(
                non_null_frac * stats.variance
                + non_null_frac * (1 - non_null_frac) * shift**2
            )
            sql = f"({sql} - {number(stats.median + non_null_frac * shift)}) / {number(stddev or 1)}"
        return [EncodedInput(self.name, self.column, sql)]


@dataclass(frozen=True)
class NullIndicator:
    """Emits 1 where the column is null and 0 otherwise."""

    column: str
    name: str

    def inputs(self, stats: CategoricalStats | ContinuousStats) -> list[EncodedInput]:
        return [
            EncodedInput(self.name, self.column, f"int({quote(self.column)} IS NULL)")
        ]


@dataclass(frozen=True)
class ObservedNullIndicators:
    """Emits `<column>_was_null`, optionally preceded by `<column>_was_present`, if the training data has nulls."""

    column: str
    with_present: bool = False

    def inputs(self, stats: CategoricalStats | ContinuousStats) -> list[EncodedInput]:
        predicates = (
            {"present": "IS NOT NULL", "null": "IS NULL"}
            if self.with_present
            else {"null": "IS NULL"}
        )
        return [
            EncodedInput(
                f"{self.column}_was_{suffix}",
                self.column,
                f"int({quote(self.column)} {predicate})",
            )
            for suffix, predicate in predicates.items()
            if stats.n_null
        ]


@dataclass(frozen=True)
class OneHotEncoder:
    """Emits a 0/1 input per training level, e.g. 'marital_9'. Unseen levels and unimputed nulls are all zeros."""

    column: str
    drop_first: bool = False
    fill: bool = True

    def inputs(self, stats: CategoricalStats) -> list[EncodedInput]:
        value_sql = _fill_null_sql(self.column, stats.mode if self.fill else None)
        return [
            EncodedInput(
                f"{self.column}_{str(level).removesuffix('.0')}",
                self.column,
                f"int({value_sql} <=> {number(level)})",
            )
            for level in stats.ascending[self.drop_first :]
        ]


@dataclass(frozen=True)
class OrdinalEncoder:
    """Encodes the mode-imputed value as its 0-based rank among the training levels, or -1 if unseen."""

    column: str
    name: str

    def inputs(self, stats: CategoricalStats) -> list[EncodedInput]:
        return [
            EncodedInput(
                self.name,
                self.column,
                f"{_level_index_sql(_fill_null_sql(self.column, stats.mode), stats.ascending)} - 1",
            )
        ]


@dataclass(frozen=True)
class TargetMeanEncoder:
    """Encodes the mode-imputed level as its mean label, shrunk towards the global mean.

    Unseen levels get the global mean. A level's own mean has a weight of 0.5 at `half_trust` rows, and every
    additional `smoothing` rows multiply the odds of that weight by e.
    """

    column: str
    name: str
    half_trust: float = 20
    smoothing: float = 10

    def inputs(self, stats: CategoricalStats) -> list[EncodedInput]:
        prior = (
            sum(stats.positives.values()) / sum(stats.rows.values())
            if stats.rows
            else None
        )
        levels = stats.ascending
        mode = stats.mode
        encoded = [prior]
        for level in levels:
            merged_levels = (level, None) if level == mode else (level,)
            n_rows = sum(stats.rows.get(key, 0) for key in merged_levels)
            mean = sum(stats.positives.get(key, 0) for key in merged_levels) / n_rows
            weight = 1 / (1 + math.exp((self.half_trust - n_rows) / self.smoothing))
            encoded.append(weight * mean + (1 - weight) * prior)
        sql = f"array({', '.join(map(number, encoded))})[{_level_index_sql(_fill_null_sql(self.column, mode), levels)}]"
        return [EncodedInput(self.name, self.column, sql)]


@dataclass(frozen=True)
class EmbeddingIndexer:
    """Maps a code to an index from 0 (unknown) to `size` in an embedding table of width `dimensions`.

    The index is the code minus `offset` or, with `by_rank`, its rank among the training levels.
    """

    column: str
    name: str
    size: int
    dimensions: int
    offset: int = 0
    by_rank: bool = False

    def inputs(self, stats: CategoricalStats) -> list[EncodedInput]:
        value_sql = f"double({quote(self.column)})"
        index_sql = (
            _level_index_sql(value_sql, stats.ascending)
            if self.by_rank
            else f"greatest({value_sql} - {self.offset}, 0)"
        )
        return [
            EncodedInput(
                self.name, self.column, f"int(least({index_sql}, {self.size}))"
            )
        ]

    def level_of(self, index: int, training_levels: Sequence[float]) -> float | None:
        """Return the code for a 1-based embedding index, or None if there is none."""
        if not self.by_rank:
            return index + self.offset
        return training_levels[index - 1] if index <= len(training_levels) else None


FeatureTransform = (
    ModeImputer
    | MedianImputer
    | ContinuousEncoder
    | NullIndicator
    | ObservedNullIndicators
    | OneHotEncoder
    | OrdinalEncoder
    | TargetMeanEncoder
    | EmbeddingIndexer
)


class FittedEncoding(SavableModel):
    """An ordered list of fitted inputs. `transform` adds each as a column, replacing any with the same name."""

    def __init__(
        self,
        inputs: Sequence[EncodedInput],
        levels: dict[str, list[float]],
        unanswered: Sequence[str] = (),
    ):
        super().__init__()
        self.inputs = list(inputs)
        self.levels = levels
        self.unanswered = list(unanswered)

    @property
    def names(self) -> list[str]:
        return [encoded.name for encoded in self.inputs]

    def only(self, names: Sequence[str]) -> FittedEncoding:
        """Return an encoding restricted to the named inputs, in the given order."""
        inputs_by_name = {encoded.name: encoded for encoded in self.inputs}
        return FittedEncoding(
            [inputs_by_name[name] for name in names], self.levels, self.unanswered
        )

    def array(self, dtype: str = "double") -> Column:
        """Assemble all inputs into an array. Features that were all null in training carry no signal and become 0."""
        exprs = (
            "0" if encoded.parent in self.unanswered else encoded.sql
            for encoded in self.inputs
        )
        return F.expr(f"array({', '.join(f'{dtype}({expr})' for expr in exprs)})").cast(
            f"array<{dtype}>"
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {encoded.name: F.expr(encoded.sql) for encoded in self.inputs}
        )

    def dump(self, path: str) -> dict:
        return {
            "inputs": self.inputs,
            "levels": self.levels,
            "unanswered": self.unanswered,
        }

    @classmethod
    def restore(cls, state: dict, path: str) -> FittedEncoding:
        return cls(
            [EncodedInput(*fields) for fields in state["inputs"]],
            state["levels"],
            state["unanswered"],
        )


def _profile_categorical(
    train_df: DataFrame, columns: Sequence[str], label: str | None
) -> dict[str, CategoricalStats]:
    profiles = {name: CategoricalStats() for name in columns}
    if columns:
        long_df = melt(
            train_df.withColumn("_label", F.col(label) if label else F.lit(0)),
            ["_label"],
            columns,
        )
        counts_df = long_df.groupBy("var_name", "value").agg(
            F.count("*"), F.sum("_label")
        )
        for name, level, n_rows, positives in collect_bounded(
            counts_df, MAX_LEVELS, "levels of the coded features"
        ):
            profiles[name].rows[level] = n_rows
            profiles[name].positives[level] = positives or 0
    return profiles


def _profile_continuous(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, ContinuousStats]:
    profiles = {name: ContinuousStats() for name in columns}
    if columns:
        for row in describe_columns(train_df, columns).collect():
            variance = (
                (row.std_value or 0) ** 2 * (1 - 1 / row.n_values)
                if row.n_values
                else None
            )
            n_null = row.n_rows - row.n_values
            profiles[row.var_name] = ContinuousStats(
                n_null, row.n_values, row.mean_value, variance, row.median_value
            )
    return profiles


class FeatureEncoder(Estimator):
    """Fits the transforms in `treatments` to unweighted training data. Only `TargetMeanEncoder` requires `label`."""

    def __init__(
        self, treatments: Sequence[FeatureTransform], label: str | None = None
    ):
        super().__init__()
        self.treatments = list(treatments)
        self.label = label

    @property
    def features(self) -> list[str]:
        return list(dict.fromkeys(transform.column for transform in self.treatments))

    def _fit(self, train_df: DataFrame) -> FittedEncoding:
        continuous_cols = sorted(
            {
                transform.column
                for transform in self.treatments
                if isinstance(transform, ContinuousEncoder)
            }
        )
        categorical_cols = [
            name for name in self.features if name not in continuous_cols
        ]
        categorical_stats, continuous_stats = run_concurrently(
            train_df.sparkSession,
            lambda: _profile_categorical(train_df, categorical_cols, self.label),
            lambda: _profile_continuous(train_df, continuous_cols),
        )
        profiles = categorical_stats | continuous_stats
        return FittedEncoding(
            [
                encoded
                for transform in self.treatments
                for encoded in transform.inputs(profiles[transform.column])
            ],
            {name: stats.ascending for name, stats in categorical_stats.items()},
            [name for name, stats in profiles.items() if stats.median is None],
        )
