"""Data quality audits for the rankings: excluded rows, duplicates, and differences in null and join semantics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillrank.functions.days import DayRange
from tillrank.measures import select_sale_lines, select_store_rows
from tillrank.operators.aggregates import sum_by_keys
from tillrank.operators.ranking import number_rows
from tillrank.schemas import MONEY_TOTAL, STORE_SALES

# Rule name -> SQL predicate each sale line must satisfy. A rule is reported as unchecked if any input is null.
AMOUNT_RULES = {
    "ext_sales_price": "ss_ext_sales_price = ss_quantity * ss_sales_price",
    "net_paid": "ss_net_paid = ss_ext_sales_price - ss_coupon_amt",
    "net_paid_inc_tax": "ss_net_paid_inc_tax = ss_net_paid + ss_ext_tax",
    "net_profit": "ss_net_profit = ss_net_paid - ss_ext_wholesale_cost",
}


def compare_null_rules(sales: DataFrame, days: DayRange) -> DataFrame:
    """Compare each store's units and rank under SQL null semantics and with incomplete rows dropped."""
    is_complete = col("store_sk").isNotNull() & col("item_sk").isNotNull()
    units = (
        select_sale_lines(sales, [], days, optional=["store_sk", "item_sk", "quantity"])
        .groupBy("store_sk")
        .agg(
            F.sum("quantity").alias("sql_quantity"),
            F.sum(when(is_complete, col("quantity"))).alias("strict_quantity"),
        )
    )
    for rule in ("sql", "strict"):
        units = number_rows(
            units, [desc(f"{rule}_quantity"), "store_sk"], place=f"{rule}_place"
        )
    return units.selectExpr(
        "store_sk",
        "sql_quantity",
        "sql_place",
        "strict_quantity",
        "IF(strict_quantity IS NULL, NULL, strict_place) AS strict_place",
        "(sql_quantity = strict_quantity AND sql_place = strict_place) IS TRUE AS agrees",
    )


def compare_join_rules(
    sales: DataFrame, stores: DataFrame, days: DayRange
) -> DataFrame:
    """Compare each store's revenue across the three top-stores reports: SQL join, lookup and zero fill."""
    revenue = sum_by_keys(
        select_sale_lines(sales, ["store_sk"], days, ["net_paid"]),
        ["store_sk"],
        "net_paid",
    )
    total = col("net_paid")
    has_floor_space = col("has_floor_space")
    return (
        revenue.join(_summarise_store_listings(stores), "store_sk", "full")
        .select(
            "store_sk",
            coalesce("listed_rows", lit(0)).alias("listed_rows"),
            (total * col("listed_rows")).cast(MONEY_TOTAL).alias("joined_net_paid"),
            when(has_floor_space, total).alias("lookup_net_paid"),
            when(has_floor_space, _coalesce_to_zero(total)).alias(
                "zero_filled_net_paid"
            ),
        )
        .withColumn("agrees", expr("(joined_net_paid = lookup_net_paid) IS TRUE"))
    )


def revenue_coverage_audit(
    sales: DataFrame, stores: DataFrame, days: DayRange
) -> DataFrame:
    """Summarise all sales by outcome in a ranking that requires floor space: ``counted`` or an exclusion reason."""
    exclusion_reason = (
        when(col("sold_date_sk").isNull(), "no_day")
        .when(~days.holds("sold_date_sk"), "outside_range")
        .when(col("store_sk").isNull(), "no_store")
        .when(col("net_paid").isNull(), "no_amount")
    )
    lookup_outcome = (
        when(col("listed_rows").isNull(), "unlisted_store")
        .when(~col("has_floor_space"), "no_floor_space")
        .otherwise("counted")
    )
    return (
        select_sale_lines(sales, [], optional=["sold_date_sk", "store_sk", "net_paid"])
        .groupBy("store_sk", exclusion_reason.alias("fault"))
        .agg(count("*").alias("line_count"), F.sum("net_paid").alias("net_paid"))
        .join(_summarise_store_listings(stores), "store_sk", "left")
        .groupBy(coalesce("fault", lookup_outcome).alias("outcome"))
        .agg(
            F.sum("line_count").alias("line_count"),
            count("store_sk").alias("store_count"),
            F.sum("net_paid").cast(MONEY_TOTAL).alias("net_paid"),
        )
    )


def failing_sales(sales: DataFrame) -> DataFrame:
    """Return sale lines that violate any amount rule, with the rule names in ``failed_rules``."""
    failed_rules = [when(~expr(rule), name) for name, rule in AMOUNT_RULES.items()]
    any_rule_failed = " OR ".join(f"NOT ({rule})" for rule in AMOUNT_RULES.values())
    return sales.filter(any_rule_failed).withColumn(
        "failed_rules", array_compact(array(*failed_rules))
    )


def sales_amount_audit(sales: DataFrame, failures_path: str) -> DataFrame:
    """Write :func:`failing_sales` to a new table, and count each rule's outcomes per store."""
    failing_sales(sales).write.parquet(failures_path)
    outcomes = [
        struct(
            lit(name).alias("rule_name"),
            count_if(expr(rule)).alias("passed_count"),
            count_if(~expr(rule)).alias("failed_count"),
            count_if(expr(rule).isNull()).alias("unchecked_count"),
        )
        for name, rule in AMOUNT_RULES.items()
    ]
    per_store = sales.groupBy(col("ss_store_sk").alias("store_sk")).agg(
        array(*outcomes).alias("outcomes")
    )
    return per_store.select("store_sk", inline("outcomes"))


def repeated_sales_audit(sales: DataFrame) -> DataFrame:
    """Count exact duplicate lines per store, excluding first occurrences, and sum the revenue they add."""
    distinct_lines = sales.groupBy(*STORE_SALES.names).agg(count("*").alias("copies"))
    occurrences = col("copies")
    duplicate_count = col("copies") - 1
    return distinct_lines.groupBy(col("ss_store_sk").alias("store_sk")).agg(
        F.sum(occurrences).alias("line_count"),
        F.sum(duplicate_count).alias("surplus_count"),
        _coalesce_to_zero(F.sum(col("ss_net_paid") * occurrences)).alias("net_paid"),
        _coalesce_to_zero(F.sum(col("ss_net_paid") * duplicate_count)).alias(
            "surplus_net_paid"
        ),
    )


def _summarise_store_listings(stores: DataFrame) -> DataFrame:
    return (
        select_store_rows(stores, ["store_sk"], optional=["floor_space"])
        .groupBy("store_sk")
        .agg(
            count("*").alias("listed_rows"),
            (count("floor_space") > 0).alias("has_floor_space"),
        )
    )


def _coalesce_to_zero(total: Column) -> Column:
    return coalesce(total, lit(0)).cast(MONEY_TOTAL)
