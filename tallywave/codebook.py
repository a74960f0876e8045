"""Declarative description of a questionnaire: its codes, derived variables and sampling design.

A codebook is resolved against each wave's schema when the query plan is built, because questions are
renamed and rotated between waves. Entries whose columns are missing from a wave are skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    StructType,
)

from tallywave.functions.sqltext import is_in, number, quote, text
from tallywave.runtime import collect_bounded

WAVE_COL = "survey_year"

MAX_CODEBOOK_ENTRIES = 100_000


class SurveyDesign(NamedTuple):
    """Names of the sampling design columns."""

    weight: str
    stratum: str
    cluster: str


@dataclass(frozen=True)
class RecodeRule:
    """Sentinel codes for nonresponse (`to_null`) or "none" (`to_zero`) in the given columns."""

    columns: Sequence[str]
    to_null: Sequence[float] = ()
    to_zero: Sequence[float] = ()


@dataclass(frozen=True)
class RenamedVariable:
    """The canonical name and type of a question whose column name varies between waves."""

    name: str
    sources: Sequence[str]
    dtype: str = "double"

    def sql(self, source_expr: str) -> str:
        return f"try_cast({source_expr} AS {self.dtype})"


@dataclass(frozen=True)
class FlagVariable:
    """A binary indicator: 1 if the source is in `positives`, null if it is null or a nonresponse code, else 0."""

    name: str
    sources: Sequence[str]
    positives: Sequence[float] = (1,)
    non_answers: Sequence[float] = ()
    dtype = "int"

    def sql(self, source_expr: str) -> str:
        return f"IF({is_in(source_expr, self.non_answers)}, NULL, int({is_in(source_expr, self.positives)}))"


@dataclass(frozen=True)
class ScaledVariable:
    """A measure stored with implied decimal places."""

    name: str
    sources: Sequence[str]
    divisor: float
    dtype = "double"

    def sql(self, source_expr: str) -> str:
        return f"{source_expr} / {number(self.divisor)}"


@dataclass(frozen=True)
class TopCodedVariable:
    """An ordinal variable whose upper brackets are collapsed into `top`.

    Nulls are preserved unless `missing_to_top` is set.
    """

    name: str
    sources: Sequence[str]
    top: float
    missing_to_top: bool = False
    dtype = "double"

    def sql(self, source_expr: str) -> str:
        capped_expr = f"IF({source_expr} > {number(self.top - 1)}, {number(self.top)}, {source_expr})"
        return (
            f"coalesce({capped_expr}, {number(self.top)})"
            if self.missing_to_top
            else capped_expr
        )


DerivedVariable = RenamedVariable | FlagVariable | ScaledVariable | TopCodedVariable


class RecodeConditions(NamedTuple):
    """SQL predicates that match the raw values to recode."""

    to_null: str
    to_zero: str


def nan_to_null_sql(column: StructField) -> str:
    """Return SQL that replaces NaN with null in a column. Needed because Spark orders NaN above every number."""
    quoted_name = quote(column.name)
    is_floating = isinstance(column.dataType, (DoubleType, FloatType))
    return f"nanvl({quoted_name}, NULL)" if is_floating else quoted_name


@dataclass(frozen=True)
class Codebook:
    """Cleaning configuration for a questionnaire.

    `derived` variables are computed from cleaned values, using the first source column present in the wave.
    If a name is defined more than once, the first applicable definition is used. `admin` columns are
    excluded from modelling tables. Quality reports show the distribution of each of the `key_variables`
    and count values that are outside `ranges` or equal to one of the `top_codes`.

    A wave assembled from files with different schemas needs a `layout_column`, which lists the
    `alternative_sources` present in each row's file. Each row then uses the first source present in its file.
    """

    rules: Sequence[RecodeRule] = ()
    derived: Sequence[DerivedVariable] = ()
    design: SurveyDesign = SurveyDesign("weight", "stratum", "cluster")
    admin: Sequence[str] = ()
    key_variables: Sequence[str] = ()
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    top_codes: Mapping[str, float] = field(default_factory=dict)
    layout_column: str | None = None

    @classmethod
    def from_table(cls, entries_df: DataFrame) -> Codebook:
        """Build a codebook of recode rules from a table of var_name, code_value and treatment ('missing' or 'zero')."""
        recodes_df = entries_df.filter(
            F.col("treatment").isin("missing", "zero")
        ).dropna(subset="code_value")
        recodes_df = recodes_df.select("var_name", "code_value", "treatment")
        return cls(
            [
                (
                    RecodeRule([name], to_null=[code])
                    if treatment == "missing"
                    else RecodeRule([name], to_zero=[code])
                )
                for name, code, treatment in collect_bounded(
                    recodes_df, MAX_CODEBOOK_ENTRIES, "codes to replace"
                )
            ]
        )

    def extended(
        self, rules: Sequence[RecodeRule] = (), derived: Sequence[DerivedVariable] = ()
    ) -> Codebook:
        """Return a copy with the given rules and derived variables appended."""
        return replace(
            self, rules=(*self.rules, *rules), derived=(*self.derived, *derived)
        )

    @property
    def flags(self) -> list[str]:
        """The names of the derived flags."""
        return list(
            dict.fromkeys(
                variable.name
                for variable in self.derived
                if isinstance(variable, FlagVariable)
            )
        )

    @property
    def alternative_sources(self) -> list[str]:
        """The source columns of derived variables that have more than one candidate source."""
        n_sources = Counter(
            variable.name for variable in self.derived for _ in variable.sources
        )
        return [
            source
            for variable in self.derived
            for source in variable.sources
            if n_sources[variable.name] > 1
        ]

    def dtype(self, name: str) -> str:
        """Return the data type to use for a variable that is missing from a wave."""
        return next(
            (variable.dtype for variable in self.derived if variable.name == name),
            "double",
        )

    def hits(self, schema: StructType) -> dict[str, RecodeConditions]:
        """Return the recode conditions for each numeric column with rules. Rules on the same column are combined."""
        conditions = {}
        for column in schema:
            rules = [rule for rule in self.rules if column.name in rule.columns]
            if rules and isinstance(column.dataType, NumericType):
                to_null = {code for rule in rules for code in rule.to_null}
                to_zero = {code for rule in rules for code in rule.to_zero} - to_null
                name = quote(column.name)
                conditions[column.name] = RecodeConditions(
                    is_in(name, sorted(to_null)), is_in(name, sorted(to_zero))
                )
        return conditions

    def cleaned_sql(self, schema: StructType) -> dict[str, str]:
        """Return SQL expressions for a wave's cleaned columns, followed by the new variables derivable from them."""
        exprs = {
            column.name: nan_to_null_sql(column)
            for column in schema
            if column.name != self.layout_column
        }
        for name, (to_null, to_zero) in self.hits(schema).items():
            exprs[name] = f"IF({to_null}, NULL, IF({to_zero}, 0, {exprs[name]}))"
        derived_exprs = {}
        for variable in self.derived:
            for source in variable.sources:
                if source in exprs and (
                    variable.name not in exprs or variable.name in variable.sources
                ):
                    derived_exprs.setdefault(variable.name, {}).setdefault(
                        source, variable.sql(exprs[source])
                    )
        for name, candidates in derived_exprs.items():
            exprs[name] = next(iter(candidates.values()))
            if self.layout_column and len(candidates) > 1:
                layout = quote(self.layout_column)
                cases = (
                    f"WHEN array_contains({layout}, {text(key)}) THEN {sql}"
                    for key, sql in candidates.items()
                )
                exprs[name] = f"CASE {' '.join(cases)} END"
        return exprs
