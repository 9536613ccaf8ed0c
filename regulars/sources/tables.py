"""Input table readers and helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, either a Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` by name."""
    return spark.read.parquet(get_table_path(data_dir, name))


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order log, which has one row per logged order attempt."""
    return read_table(spark, data_dir, "food_orders")


def label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labels, which may contain duplicate or conflicting rows."""
    return read_table(spark, data_dir, "return_labels")


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of new orders and corrections to the order log."""
    return read_table(spark, data_dir, "order_feed")


def read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of predictions served by the scoring models."""
    return read_table(spark, data_dir, "past_predictions")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid running Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
