"""Cluster the sales table by day for data skipping, so reports read only the requested days."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, xxhash64


def cluster_by_day(sales: DataFrame, path: str) -> DataFrame:
    """Write the sales to a new Parquet table clustered by day, and read it back.

    Each row group then covers few days, so a day filter can skip row groups using Parquet statistics.
    Unlike partitioning by day, this produces evenly sized files even with skewed or mistyped day keys.
    """
    # Salt the range partitioning so that one day, or many identical rows, can span multiple files.
    salt = xxhash64("ss_ticket_number", "ss_item_sk", spark_partition_id())
    clustered = (
        sales.withColumn("_spread", salt)
        .repartitionByRange("ss_sold_date_sk", "_spread")
        .drop("_spread")
    )
    clustered.sortWithinPartitions(
        "ss_sold_date_sk", "ss_store_sk", "ss_ticket_number"
    ).write.parquet(path)
    return sales.sparkSession.read.schema(sales.schema).parquet(path)
