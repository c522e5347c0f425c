"""Batch and streaming I/O for Parquet tables. A table is a single file or a directory."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.functions.sql import quoted
from riskloom.schemas import TABLE_SCHEMAS, to_ddl
from riskloom.sources.files import Location
from riskloom.sources.versioned import VersionedTable
from riskloom.sources.workspace import new_run_dir, get_task_slots

# Session config key and default for the maximum input size of a micro-batch.
BATCH_BYTES_KEY = "spark.riskloom.batchBytes"
DEFAULT_BATCH_BYTES = 64 << 30
MIN_TASK_BYTES = 256 << 10
# Spark's minimum file split size under the default configuration.
MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def require_table(spark: SparkSession, path: str) -> Location:
    """Return a table's location, raising ``MissingInputError`` if it does not exist."""
    location = Location(spark, path)
    if not location.exists():
        raise MissingInputError(f"no table at {path}")
    return location


def read_path(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Read a plain or versioned table, using ``schema`` if given and its stored schema otherwise.

    CPU-heavy jobs pass an ID column as ``spread_by``; see :func:`repartition_if_needed`.
    """
    location = require_table(spark, path)
    versioned_table = VersionedTable(spark, path)
    if versioned_table.exists():
        return versioned_table.read().selectExpr(*(schema or "*"))
    reader = spark.read.schema(to_ddl(schema)) if schema else spark.read
    df = reader.parquet(str(location))
    return repartition_if_needed(df, location, spread_by) if spread_by else df


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a named table from a data directory."""
    return read_path(
        spark, table_path(data_dir, name), TABLE_SCHEMAS.get(name), spread_by
    )


def repartition_if_needed(df: DataFrame, source: Location, column: str) -> DataFrame:
    """Repartition by ``column`` if the input has too few row groups to use the whole cluster.

    Each row group is read by one task, so parsing or scoring a table with few files would leave
    most cores idle. Tables with many files, which includes all large ones, are returned unchanged.
    """
    num_files, total_bytes = source.usage()
    num_tasks = min(get_task_slots(df.sparkSession), total_bytes // MIN_TASK_BYTES)
    if num_tasks <= 2 * num_files:
        return df
    num_splits = min(source.row_groups(), num_files + total_bytes // MIN_SPLIT_BYTES)
    return df.repartition(num_tasks, column) if num_tasks > 2 * num_splits else df


def get_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch while a stream processes a backlog."""
    return int(spark.conf.get(BATCH_BYTES_KEY, str(DEFAULT_BATCH_BYTES)))


def stream_path(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    spread_by: str | None = None,
    bytes_per_batch: int | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """Read a table as a file stream, picking up new files as they are added.

    Each micro-batch reads whole files up to ``bytes_per_batch`` (default: :func:`get_batch_bytes`).
    If ``partitioned``, partition columns are read from directory names. For a versioned table, the
    stream reads the version that is current when it starts.
    """
    location = require_table(spark, path)
    versioned_table = VersionedTable(spark, path)
    reader = spark.readStream.schema(to_ddl(schema)).options(
        recursiveFileLookup=not partitioned,
        maxBytesPerTrigger=bytes_per_batch or get_batch_bytes(spark),
    )
    if versioned_table.exists():
        return reader.parquet(versioned_table.folder_pattern()).selectExpr(*schema)
    df = reader.parquet(str(location)).selectExpr(*schema)
    return repartition_if_needed(df, location, spread_by) if spread_by else df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a named table from a data directory."""
    return stream_path(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_output(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Read a job's current output, which may not contain any files yet."""
    return spark.read.schema(to_ddl(schema)).parquet(path).selectExpr(*schema)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. An existing path is never overwritten."""
    df.write.partitionBy(*partition_by).parquet(path)
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df.selectExpr(*map(quoted, df.columns))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to shared scratch storage and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics for deciding whether to use a broadcast join.
    """
    return write_table(df, new_run_dir(df.sparkSession, name))


def materialize_with_count(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    saved_df = materialize(df.observe(observation, expr("count(*) AS rows")), name)
    return saved_df, observation.get["rows"]


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Spark job or Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
