"""Union DataFrames with different schemas."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_tagged(tables: Mapping[str, DataFrame], tag_col: str = "tag") -> DataFrame:
    """Union tables by column name, tagging each row with its source table. Missing columns are filled with nulls."""
    tagged_dfs = [
        df.select(lit(name).alias(tag_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
