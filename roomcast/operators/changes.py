"""Change-feed operators for a keyed table.

A change row carries a key, the table's values, ``_change_type`` (insert,
update_preimage, update_postimage, delete), ``_commit_version`` and
``_commit_timestamp``.  The state of a key is decided by its highest version:
absent after a delete, else the values of that version's insert or post-image.

Every operator here is an aggregation with partial (map-side) combining, or a
window over groups that are bounded by construction, so one hot key holding a
large share of the feed never lands in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.columns import utc_day

VERSION = "_commit_version"
TIMESTAMP = "_commit_timestamp"
CHANGE = "_change_type"
STATE_CHANGES = ("insert", "update_postimage", "delete")
ROWS_PER_TASK = 1_000_000    # whole rows that one task groups; it holds each different one in memory


def change_rank(col: str = CHANGE) -> Column:
    """Within one version a delete wins over a new image; pre-images never set state."""
    return F.when(F.col(col) == "delete", F.lit(2)).when(F.col(col).isin("insert", "update_postimage"), F.lit(1)).otherwise(F.lit(0))


def reduce_changes(changes: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Per key, the latest state-setting change: ``key, _commit_version, _rank, values...``.

    ``_rank`` is 1 for a live row and 2 for a delete (a tombstone).  Replayed copies and
    arrival order do not matter: the result is a max over (version, rank).
    """
    rows = changes.where(F.col(CHANGE).isin(*STATE_CHANGES))
    best = F.max(F.struct(F.col(VERSION).alias("__version"), change_rank().alias("__rank"), *[F.col(c) for c in value_cols])).alias("__s")
    return rows.groupBy(key).agg(best).select(
        key, F.col("__s.__version").alias(VERSION), F.col("__s.__rank").alias("_rank"), *[F.col("__s." + c).alias(c) for c in value_cols]
    )


def state_rows(changes: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """State-setting change rows in the shape of a reduced state, not yet reduced per key."""
    rows = changes.where(F.col(CHANGE).isin(*STATE_CHANGES))
    return rows.select(key, F.col(VERSION), change_rank().alias("_rank"), *[F.col(c) for c in value_cols])


def merge_states(a: DataFrame, b: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Combine two states (reduced, or rows from ``state_rows``): per key the higher version wins.

    Idempotent and order-free, so re-applying a batch or splitting changes differently
    gives the same state.
    """
    both = a.unionByName(b)
    best = F.max(F.struct(F.col(VERSION).alias("__version"), F.col("_rank").alias("__rank"), *[F.col(c) for c in value_cols])).alias("__s")
    return both.groupBy(key).agg(best).select(
        key, F.col("__s.__version").alias(VERSION), F.col("__s.__rank").alias("_rank"), *[F.col("__s." + c).alias(c) for c in value_cols]
    )


def live_rows(state: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Keys that are present in a reduced state, with their values."""
    return state.where(F.col("_rank") == 1).select(key, *value_cols)


def table_state(changes: DataFrame, key: str, value_cols: list[str], as_of=None) -> DataFrame:
    """The keyed table rebuilt from its change feed, optionally as it stood at instant ``as_of``."""
    if as_of is not None:
        changes = changes.where(F.col(TIMESTAMP) <= F.lit(as_of).cast("timestamp"))
    return live_rows(reduce_changes(changes, key, value_cols), key, value_cols)


def previous_per_key(rows: DataFrame, key: str, order_col: str, payload: list[str], buckets: int = 1024) -> DataFrame:
    """For rows unique per (key, order), attach the key's previous row as ``_prev`` (``__order`` and the payload).

    A plain window partitioned by key would put a hot key in one task.  Instead rows are cut
    into ``buckets`` ranges of ``order_col``: the previous row is looked up inside the
    (key, range) group, and the first row of a group takes the last row of the key's
    previous non-empty range, found by a window over one row per (key, range).
    """
    bounds = rows.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return rows.withColumn("_prev", F.lit(None).cast(rows.select(F.struct(*payload)).schema[0].dataType))
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    item = F.struct(F.col(order_col).alias("__order"), *[F.col(c) for c in payload])
    b = rows.withColumn("_b", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("long"))
    inner = b.withColumn("_p", F.lag(item).over(Window.partitionBy(key, "_b").orderBy(order_col)))
    last = b.groupBy(key, "_b").agg(F.max(item).alias("_last"))
    carried = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_b"))).select(key, "_b", "_carry")
    joined = inner.join(carried, [key, "_b"])
    return joined.withColumn("_prev", F.coalesce(F.col("_p"), F.col("_carry"))).drop("_b", "_p", "_carry")


def version_states(changes: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """One row per (key, version): the state the version leaves, ``_after_live`` and its values."""
    per_version = changes.groupBy(key, VERSION).agg(
        F.max(F.struct(change_rank().alias("__rank"), *[F.col(c) for c in value_cols])).alias("__s")
    )
    return per_version.select(
        key, VERSION, (F.col("__s.__rank") == 1).alias("_after_live"), *[F.col("__s." + c).alias(c) for c in value_cols]
    )


def consistency_problems(changes: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Pre-images and deletes that do not match the state left by the key's previous commit,
    and inserts over a live key: ``key, _commit_version, _change_type, problem``."""
    states = version_states(changes, key, value_cols)
    with_prev = previous_per_key(states, key, VERSION, ["_after_live", *value_cols])
    prior = with_prev.select(
        key, VERSION,
        F.when(F.col("_prev").isNotNull() & F.col("_prev._after_live"), F.lit(True)).otherwise(F.lit(False)).alias("_has_state"),
        F.struct(*[F.col("_prev." + c).alias(c) for c in value_cols]).alias("_state"),
    )
    checked = changes.where(F.col(CHANGE).isin("update_preimage", "delete", "insert")).select(
        key, VERSION, CHANGE, F.struct(*[F.col(c) for c in value_cols]).alias("_vals")
    ).dropDuplicates([key, VERSION, CHANGE])
    joined = checked.join(prior, [key, VERSION])
    problem = (
        F.when((F.col(CHANGE) == "insert") & F.col("_has_state"), F.lit("insert_over_live"))
        .when((F.col(CHANGE) != "insert") & ~F.col("_has_state"), F.lit("no_prior_row"))
        .when((F.col(CHANGE) != "insert") & ~F.col("_vals").eqNullSafe(F.col("_state")), F.lit("mismatch"))
    )
    return joined.select(key, VERSION, CHANGE, problem.alias("problem")).where(F.col("problem").isNotNull())


def commit_summary(changes: DataFrame, key: str) -> DataFrame:
    """Per commit: its first timestamp, rows (replays included), keys, and keys inserted, updated, deleted."""
    per_key = changes.groupBy(VERSION, key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(TIMESTAMP).alias("_ts"),
        F.max((F.col(CHANGE) == "insert").cast("int")).alias("_ins"),
        F.max((F.col(CHANGE) == "update_postimage").cast("int")).alias("_upd"),
        F.max((F.col(CHANGE) == "delete").cast("int")).alias("_del"),
    )
    return per_key.groupBy(VERSION).agg(
        F.min("_ts").alias("commit_timestamp"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("_ins").cast("bigint").alias("inserts"),
        F.sum("_upd").cast("bigint").alias("updates"),
        F.sum("_del").cast("bigint").alias("deletes"),
    )


def flip_counts(changes: DataFrame, key: str, flag: str) -> DataFrame:
    """Per key: update versions and those whose post-image ``flag`` differs from the pre-image's."""
    images = changes.where(F.col(CHANGE).isin("update_preimage", "update_postimage"))
    per_version = images.groupBy(key, VERSION).agg(
        F.max(F.when(F.col(CHANGE) == "update_preimage", F.struct(F.col(flag).alias("f")))).alias("_pre"),
        F.max(F.when(F.col(CHANGE) == "update_postimage", F.struct(F.col(flag).alias("f")))).alias("_post"),
    )
    flipped = F.col("_pre").isNotNull() & F.col("_post").isNotNull() & ~F.col("_pre.f").eqNullSafe(F.col("_post.f"))
    return per_version.groupBy(key).agg(
        F.count(F.lit(1)).alias("updates"), F.count_if(flipped).alias("flips")
    )


def replayed_rows(changes: DataFrame) -> DataFrame:
    """Groups of two or more identical change rows (null equals null), with ``copies``.

    Nearly all rows differ, so combining them before the shuffle would only fill memory.  They are dealt out first, to
    more tasks the more rows there are.  Floating-point columns do not count there, as equal ones can differ in their bits.
    """
    exact = [f.name for f in changes.schema.fields if f.dataType.typeName() not in ("double", "float")]
    tasks = max(changes.sparkSession.sparkContext.defaultParallelism, math.ceil(changes.count() / ROWS_PER_TASK))
    return changes.repartition(tasks, *exact).groupBy(*changes.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def daily_quality(changes: DataFrame, labels: DataFrame, key: str, flag: str, label: str) -> DataFrame:
    """How well the live rows' 0/1 ``flag`` matched ``label`` at the end of each UTC day with changes.

    A key's state changes a few times, so it is counted as differences: what a day's change adds, less what the state
    before it had added.  Summed over the days so far they give each day's totals, in one pass over the feed.
    Returns ``day, rows`` (live keys with a label), ``accuracy`` (null without rows) and ``precision`` (0 if none is flagged).
    """
    state = F.struct(F.col(VERSION).alias("version"), change_rank().alias("rank"), F.col(flag).alias("flag"))
    per_day = changes.where(F.col(CHANGE).isin(*STATE_CHANGES)).groupBy(key, utc_day(TIMESTAMP).alias("day")).agg(F.max(state).alias("_s"))
    so_far = Window.partitionBy(key).orderBy("day")      # over one row per day
    known = per_day.join(labels.select(key, F.col(label).alias("_label")), key).withColumn("_s", F.max("_s").over(so_far))
    known = known.withColumn("_before", F.lag("_s").over(so_far))

    def counts(s: str) -> dict[str, Column]:
        live, flagged = F.col(f"{s}.rank") == 1, F.col(f"{s}.flag") == 1
        return {"rows": live, "right": live & (F.col(f"{s}.flag") == F.col("_label")), "flagged": live & flagged,
                "hits": live & flagged & (F.col("_label") == 1)}

    now, before = counts("_s"), counts("_before")
    moved = known.groupBy("day").agg(*[(F.count_if(now[c]) - F.count_if(before[c])).alias(c) for c in now])
    days = changes.select(utc_day(TIMESTAMP).alias("day")).distinct().join(moved, "day", "left")
    until = Window.orderBy("day")                        # over one row per day
    total = days.select("day", *[F.coalesce(F.sum(c).over(until), F.lit(0)).cast("long").alias(c) for c in now])
    return total.select("day", "rows", F.try_divide("right", "rows").alias("accuracy"),
                        F.coalesce(F.try_divide("hits", "flagged"), F.lit(0.0)).alias("precision"))
