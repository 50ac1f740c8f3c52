"""Named, typed feature functions registered in the catalog and applied by binding
columns to parameters by name.

A function is a SQL function (``CREATE FUNCTION ... RETURN expr``), so Catalyst
inlines its body and it runs inside generated code like any built-in expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureFunctionDef:
    """A SQL function: name, ordered typed parameters, return type and body."""

    name: str
    params: tuple[tuple[str, str], ...]
    returns: str
    body: str
    comment: str = ""

    def ddl(self, temporary: bool = False) -> str:
        params = ", ".join(f"{p} {t}" for p, t in self.params)
        kind = "TEMPORARY FUNCTION" if temporary else "FUNCTION"
        comment = f" COMMENT '{self.comment}'" if self.comment else ""
        return f"CREATE OR REPLACE {kind} {self.name}({params}) RETURNS {self.returns}{comment} RETURN {self.body}"


STAY_LENGTH = FeatureFunctionDef(
    name="no_of_nights",
    params=(("no_of_week_nights", "INT"), ("no_of_weekend_nights", "INT")),
    returns="INT",
    body="no_of_week_nights + no_of_weekend_nights",
    comment="Nights of a stay: week plus weekend nights",
)


def register_function(spark: SparkSession, fn: FeatureFunctionDef, database: str | None = None) -> str:
    """Register ``fn`` in the catalog and return the name to call it by.

    The function is created persistently when the catalog supports it (qualified with
    ``database`` if given), else as a session function.
    """
    qualified = f"{database}.{fn.name}" if database else fn.name
    persistent = FeatureFunctionDef(qualified, fn.params, fn.returns, fn.body, fn.comment)
    try:
        spark.sql(persistent.ddl())
        return qualified
    except Exception:
        spark.sql(fn.ddl(temporary=True))
        return fn.name


@dataclass(frozen=True)
class FeatureFunction:
    """Binds table columns to a registered function's parameters by name."""

    udf_name: str
    output_name: str
    input_bindings: dict[str, str] = field(default_factory=dict)

    def column(self, fn: FeatureFunctionDef, call_name: str | None = None) -> Column:
        missing = [p for p, _ in fn.params if p not in self.input_bindings]
        if missing:
            raise ValueError(f"unbound parameters of {fn.name}: {missing}")
        args = [F.col(self.input_bindings[p]).cast(t) for p, t in fn.params]
        return F.call_function(call_name or self.udf_name, *args).alias(self.output_name)


def apply_function(df: DataFrame, spec: FeatureFunction, fn: FeatureFunctionDef, call_name: str | None = None) -> DataFrame:
    """Add ``spec.output_name`` computed by the registered function."""
    unknown = [c for c in spec.input_bindings.values() if c not in df.columns]
    if unknown:
        raise ValueError(f"bound columns not in table: {unknown}")
    return df.withColumn(spec.output_name, spec.column(fn, call_name))
