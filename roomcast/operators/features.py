"""Keyed feature tables: building them, looking features up by key, training sets
made of lookups and feature functions, and row-level changes between two states.

Lookups are left equi-joins on the key; the join strategy is left to the
optimizer (adaptive execution broadcasts a side only when it is measured small),
because a feature table grows with the data.  Only the answers to a fixed number of
most requested keys are always broadcast.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.functions.columns import require_columns
from roomcast.functions.feature_functions import FeatureFunction, FeatureFunctionDef, register_function
from roomcast.operators.keys import require_primary_key
from roomcast.sources.schemas import KEY
from roomcast.sources.tables import read_path, replace_table, write_text

HOT_KEYS = 1000    # most requested keys whose answers are broadcast


@dataclass(frozen=True)
class FeatureLookup:
    """Features to attach from a keyed table stored at ``table_path``."""

    table_path: str
    feature_names: tuple[str, ...]
    lookup_key: str = KEY


@dataclass
class FeatureSpec:
    """Lookups, feature functions and excluded columns that turn raw rows into model rows."""

    lookups: list[FeatureLookup] = field(default_factory=list)
    functions: list[tuple[FeatureFunction, FeatureFunctionDef]] = field(default_factory=list)
    exclude_columns: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps(
            {
                "lookups": [asdict(lk) for lk in self.lookups],
                "functions": [{"spec": asdict(s), "definition": asdict(d)} for s, d in self.functions],
                "exclude_columns": self.exclude_columns,
            },
            sort_keys=True,
        )

    @staticmethod
    def from_json(text: str) -> FeatureSpec:
        raw = json.loads(text)
        lookups = [FeatureLookup(lk["table_path"], tuple(lk["feature_names"]), lk["lookup_key"]) for lk in raw["lookups"]]
        functions = []
        for f in raw["functions"]:
            s, d = f["spec"], f["definition"]
            functions.append(
                (
                    FeatureFunction(s["udf_name"], s["output_name"], dict(s["input_bindings"])),
                    FeatureFunctionDef(d["name"], tuple(tuple(p) for p in d["params"]), d["returns"], d["body"], d["comment"]),
                )
            )
        return FeatureSpec(lookups, functions, list(raw["exclude_columns"]))


def save_spec(spark: SparkSession, folder: str, name: str, spec: FeatureSpec) -> None:
    """Store a lookup spec under a new name; fails if a table lacks its key or a named feature."""
    for lk in spec.lookups:
        require_columns(read_path(spark, lk.table_path), [lk.lookup_key, *lk.feature_names], f"lookup spec {name}")
    write_text(spark, f"{folder}/{name}.json", spec.to_json())


def load_spec(spark: SparkSession, folder: str, name: str) -> FeatureSpec:
    return FeatureSpec.from_json(spark.read.text(f"{folder}/{name}.json", wholetext=True).first()[0])


def build_feature_table(df: DataFrame, key: str, casts: dict[str, str]) -> DataFrame:
    """Key plus feature columns cast to their declared types."""
    require_columns(df, [key, *casts])
    return df.select(key, *[F.col(c).cast(t).alias(c) for c, t in casts.items()])


def write_feature_table(df: DataFrame, path: str, key: str, description: str) -> None:
    """Replace the keyed table in one write, after checking the key for nulls and duplicates."""
    require_primary_key(df, [key])
    replace_table(df, path, properties={"primary_key": key, "not_null": key, "description": description})


def feature_lookup(df: DataFrame, features: DataFrame, key: str, names: list[str]) -> DataFrame:
    """Attach ``names`` from ``features`` by key; every input row is kept, a miss gives nulls."""
    require_columns(features, [key, *names], "lookup features")
    require_columns(df, [key], "lookup key")
    clash = [n for n in names if n in df.columns]
    if clash:
        raise ValueError(f"looked-up features already in the input: {clash}")
    return df.join(features.select(key, *names), key, "left")


def apply_spec(spark: SparkSession, df: DataFrame, spec: FeatureSpec, label: str | None = None) -> DataFrame:
    """Apply lookups, then feature functions, then drop excluded columns, in one lazy plan."""
    out = df
    for lk in spec.lookups:
        table = read_path(spark, lk.table_path)
        out = feature_lookup(out, table, lk.lookup_key, list(lk.feature_names))
    for fspec, fdef in spec.functions:
        call_name = register_function(spark, fdef)
        unknown = [c for c in fspec.input_bindings.values() if c not in out.columns]
        if unknown:
            raise ValueError(f"bound columns not in table: {unknown}")
        out = out.withColumn(fspec.output_name, fspec.column(fdef, call_name))
    drop = [c for c in spec.exclude_columns if c != label]
    return out.drop(*drop)


def feature_spec_lookup(keys: DataFrame, table: DataFrame, key: str, features: list[str]) -> DataFrame:
    """Resolve a named feature list for a table of keys; the spec is checked before any job runs.

    A few keys can hold most requests.  The most requested ones, ``HOT_KEYS`` at most, are answered by a broadcast
    join; their rows and those without a key then match nothing in the join by key and are spread over its tasks.
    """
    require_columns(table, [key, *features], "feature spec")
    served = table.select(key, F.struct(*features).alias("_served"))
    asked = keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = asked.orderBy(F.desc("_n"), key).limit(HOT_KEYS).join(served, key, "left").select(
        key, F.col("_served").alias("_hot"), F.lit(True).alias("_is_hot"))
    first = keys.join(F.broadcast(hot), key, "left").withColumn("_open", F.when(F.col("_is_hot").isNull(), F.col(key)))
    first = first.withColumn("_spread", F.when(F.col("_open").isNull(), F.xxhash64(*keys.columns)).otherwise(F.xxhash64("_open")))
    others = served.select(F.col(key).alias("_open"), F.xxhash64(key).alias("_spread"), "_served")
    found = F.coalesce(F.col("_hot"), F.col("_served"))
    return first.join(others, ["_open", "_spread"], "left").select(*keys.columns, *[found[f].alias(f) for f in features])


def keyed_changes(old: DataFrame, new: DataFrame, key: str, value_cols: list[str], change_col: str = "_change_type") -> DataFrame:
    """Row changes turning ``old`` into ``new`` (both keyed): insert, delete, update pre/post images.

    One full outer join on the key; values compare null-safely, unchanged keys give nothing.
    """
    o = old.select(key, F.struct(*value_cols).alias("__old"))
    n = new.select(key, F.struct(*value_cols).alias("__new"))
    joined = o.join(n, key, "full_outer")

    def tagged(kind: str, values: str):
        return F.struct(F.lit(kind).alias("kind"), F.col(values).alias("values"))

    changes = (
        F.when(F.col("__old").isNull(), F.array(tagged("insert", "__new")))
        .when(F.col("__new").isNull(), F.array(tagged("delete", "__old")))
        .when(~F.col("__old").eqNullSafe(F.col("__new")), F.array(tagged("update_preimage", "__old"), tagged("update_postimage", "__new")))
        .otherwise(F.array().cast("array<struct<kind:string,values:" + old.select(F.struct(*value_cols)).schema[0].dataType.simpleString() + ">>"))
    )
    return joined.select(key, F.explode(changes).alias("__c")).select(
        key, *[F.col("__c.values." + c).alias(c) for c in value_cols], F.col("__c.kind").alias(change_col)
    )
