"""Reading and writing tables.

Inputs are read with their declared schema (no inference pass).  Outputs are
Parquet folders: a replace is one overwrite, an append adds a ``batch_id``
partition, so reading an old version prunes partitions instead of scanning all.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from roomcast.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema=None, header: bool = True,
             options: dict[str, str] | None = None) -> DataFrame:
    """Read a CSV export.  With ``schema`` the inference pass over the file is skipped."""
    reader = spark.read.option("header", str(header).lower()).options(**(options or {}))
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "true")
    return reader.csv(path)


def read_path(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, and its path object: both work for every store that Spark can read."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that is either absent or whole: it gets its name once it is complete."""
    files, where = file_system(spark, path)
    unfinished = where.suffix("._unfinished")
    out = files.create(unfinished, True)
    out.write(text.encode("utf-8"))
    out.close()
    if not files.rename(unfinished, where):
        raise FileExistsError(f"{path} exists already")


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  properties: dict[str, str] | None = None) -> None:
    """Replace the table at ``path`` in one write; table properties go to a side file."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if properties is not None:
        write_properties(df.sparkSession, path, properties)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows, creating the table on first use.  Appending never deduplicates."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_named_table(df: DataFrame, name: str, version_col: str, version: int) -> None:
    """Append ``df`` as one version to the catalog table ``name``, creating it on first use.

    The append is recorded in ``<name>_changes``; its rows are the partition of its version.  Appending removes nothing.
    """
    spark = df.sparkSession
    df.withColumn(version_col, F.lit(version).cast(df.schema[version_col].dataType)).write.mode("append") \
        .partitionBy(version_col).saveAsTable(name)
    added = spark.table(name).where(F.col(version_col) == version).count()
    spark.range(1).select(
        F.lit(version).alias("_commit_version"), F.lit("insert").alias("_change_type"), F.lit(added).alias("rows"),
        F.current_timestamp().alias("_commit_timestamp")).write.mode("append").saveAsTable(f"{name}_changes")


def write_properties(spark: SparkSession, path: str, properties: dict[str, str]) -> None:
    """Keep a table's properties (key, description, ...) beside its data as one JSON row."""
    row = json.dumps(properties, sort_keys=True)
    spark.createDataFrame([(row,)], "properties string").coalesce(1).write.mode("overwrite").text(
        path.rstrip("/") + "_properties"
    )


def read_properties(spark: SparkSession, path: str) -> dict[str, str]:
    try:
        rows = spark.read.text(path.rstrip("/") + "_properties").collect()
    except AnalysisException:
        return {}
    return json.loads(rows[0][0]) if rows else {}


def max_value(df: DataFrame, column: str) -> int | None:
    """Largest value of a column (one small aggregate), ``None`` for an empty table."""
    row = df.agg(F.max(column).alias("m")).first()
    return None if row is None else row["m"]


def dataset_as_of(df: DataFrame, version: int, version_col: str = "batch_id") -> DataFrame:
    """Rows of a table appended by loads up to ``version``; prunes later load partitions."""
    return df.where(F.col(version_col) <= F.lit(version))
