"""Keyed tables that remember their changes.

Each replacement compares the new rows with the stored ones and appends the row
changes (inserts, pre- and post-images, deletes) as one numbered version of a
change record.  Replaying the record up to a version gives the table as it stood then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.operators.changes import CHANGE, VERSION, live_rows, reduce_changes
from roomcast.operators.features import keyed_changes
from roomcast.operators.keys import require_primary_key
from roomcast.sources.tables import max_value, path_exists, read_path, replace_table


class RecordedTable:
    """A keyed table under ``root`` with its change record.

    The versions of the table stand side by side, each complete, so a replacement never changes files that are being
    read.  A version counts once its part of the change record is written.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, value_cols: list[str], description: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.value_cols = value_cols
        self.description = description

    @property
    def record_path(self) -> str:
        return f"{self.root}/changes"

    def changes(self) -> DataFrame | None:
        """All row changes with ``_commit_version``; None before the first version."""
        return read_path(self.spark, self.record_path) if path_exists(self.spark, self.record_path) else None

    def version_path(self, version: int) -> str:
        return f"{self.root}/table/v{version}"

    def read(self, version: int) -> DataFrame:
        return read_path(self.spark, self.version_path(version))

    def replace(self, rows: DataFrame, version: int, previous: int | None = None) -> None:
        """Make ``rows`` the table of ``version`` and record what changed since version ``previous`` (None: empty).

        Fails before anything is written if a key is null or held by two rows.
        """
        rows = rows.select(self.key, *self.value_cols)
        require_primary_key(rows, [self.key])
        replace_table(rows, self.version_path(version),
                      properties={"primary_key": self.key, "not_null": self.key, "description": self.description})
        stored = self.read(version)
        before = stored.limit(0) if previous is None else self.read(previous)
        changed = keyed_changes(before, stored, self.key, self.value_cols, CHANGE)
        changed.write.mode("overwrite").parquet(f"{self.record_path}/{VERSION}={version}")

    def latest(self) -> int | None:
        """The highest recorded version."""
        changes = self.changes()
        return None if changes is None else max_value(changes, VERSION)

    def replace_latest(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the next version of the table and return it as stored."""
        last = self.latest()
        self.replace(rows, (last or 0) + 1, last)
        return self.read((last or 0) + 1)

    def replay(self, version: int) -> DataFrame:
        """The table of ``version``, from the change record alone."""
        upto = self.changes().where(F.col(VERSION) <= version)
        return live_rows(reduce_changes(upto, self.key, self.value_cols), self.key, self.value_cols)


def value_runs(changes: DataFrame, key: str, value_cols: list[str], versions: list[int]) -> DataFrame:
    """How long each key held the same values: the values, ``first_version`` and ``last_version`` (null: still held).

    ``changes`` is the complete change record over ``versions``.  A new image or an insert begins a run; the next change
    of the key ends it at the version before.  A key that drops out and returns begins a new run.
    """
    begins = changes.where(F.col(CHANGE) != "update_preimage")    # one row per key and version; a key has at most len(versions)
    next_change = F.lead(VERSION).over(Window.partitionBy(key).orderBy(VERSION))
    before = F.create_map(*[F.lit(v) for pair in zip(versions[1:], versions) for v in pair]) if len(versions) > 1 else F.lit(None)
    runs = begins.withColumn("_next", next_change).where(F.col(CHANGE) != "delete")
    return runs.select(key, *value_cols, F.col(VERSION).cast("int").alias("first_version"),
                       (before[F.col("_next").cast("int")] if len(versions) > 1 else before).cast("int").alias("last_version"))
