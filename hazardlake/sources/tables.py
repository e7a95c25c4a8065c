"""Reading stored and external tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlake.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Where a table of a folder of Parquet tables lives."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in its order, cast to its types.

    Text-typed GDP columns may arrive as numbers; casting to the declared
    type keeps every operator on one schema.
    """
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder`` in its declared schema.

    Only the declared columns are read; Catalyst prunes further to what a
    query uses and pushes filters into the scan.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def split_options(column: str, lowest: object, greatest: object, partitions: int) -> dict[str, str]:
    """JDBC options that read a table in ``partitions`` tasks, by equal ranges
    of a number, date or timestamp column between two values.  Rows outside
    them are read too, by the first and last task."""
    if partitions < 1 or lowest is None or greatest is None:
        raise ValueError("a split read needs both bounds and at least one partition")
    return {
        "partitionColumn": column,
        "lowerBound": str(lowest),
        "upperBound": str(greatest),
        "numPartitions": str(partitions),
    }


def read_jdbc(
    spark: SparkSession, url: str, table: str, options: dict[str, str], split: dict[str, str] | None = None
) -> DataFrame:
    """Read a database table through JDBC; connection settings come from the
    caller.  Without ``split`` (see ``split_options``) one task reads it all."""
    return spark.read.format("jdbc").options(url=url, dbtable=table, **options, **(split or {})).load()


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)



def spread(df: DataFrame, keys: list[str] | None = None, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the
    session's parallelism) when the scan yields fewer.

    Meant for per-row CPU work (HTML regex, XML parsing) over inputs stored
    in a few large row groups.  ``keys`` must be unique per row, so hashing
    cannot gather a hot group in one task; without keys rows are dealt round
    robin.  An input already split into enough partitions is returned
    unchanged, so large inputs get no extra shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want, *keys) if keys else df.repartition(want)
