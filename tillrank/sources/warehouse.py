"""Read tables from a warehouse: a folder with one Parquet file or folder per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillrank.schemas import TABLES
from tillrank.session import apply_default_settings


def read_table(spark: SparkSession, warehouse: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job.

    Every query plan starts here, so this also applies the default settings to a caller-provided session.
    """
    return (
        apply_default_settings(spark)
        .read.schema(TABLES[table_name])
        .parquet(f"{warehouse}/{table_name}.parquet")
    )


def read_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "store_sales")


def read_stores(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "store")
