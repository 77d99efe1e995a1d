"""Customer analytics: top customers, ticket statistics, households and promotion performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, desc, lit, when

from tillrank.functions.days import DayRange
from tillrank.measures import select_sale_lines
from tillrank.operators.aggregates import sum_by_keys, roll_up_totals
from tillrank.operators.components import connected_components
from tillrank.operators.joins import join_lookup
from tillrank.operators.ranking import number_rows, running_total, top_per_group
from tillrank.schemas import MONEY_TOTAL
from tillrank.workspace import checkpoint


def top_customers_per_store(sales: DataFrame, k: int, days: DayRange) -> DataFrame:
    """Return each store's top ``k`` customers by spend, with their ticket count and last purchase date there."""
    spending = (
        select_sale_lines(
            sales,
            ["store_sk", "customer_sk", "net_paid", "sold_date_sk"],
            days,
            ["ticket_number"],
        )
        .groupBy("store_sk", "customer_sk")
        .agg(
            F.sum("net_paid").alias("net_paid"),
            count_distinct("ticket_number").alias("ticket_count"),
            F.max("sold_date_sk").alias("last_date_sk"),
        )
    )
    top_customers = top_per_group(
        spending, ["store_sk"], k, [desc("net_paid"), "customer_sk"]
    )
    return top_customers.select(
        "store_sk", "place", "customer_sk", "net_paid", "ticket_count", "last_date_sk"
    )


def promotion_ranking(sales: DataFrame) -> DataFrame:
    """Rank all promotions by descending profit, with revenue, discounts and distinct store and item counts."""
    metric_cols = ["net_paid", "ext_discount_amt", "net_profit", "store_sk", "item_sk"]
    promotions = (
        select_sale_lines(sales, ["promo_sk"], optional=metric_cols)
        .groupBy("promo_sk")
        .agg(
            F.sum("net_paid").alias("net_paid"),
            F.sum("ext_discount_amt").alias("discount"),
            F.sum("net_profit").alias("net_profit"),
            count_distinct("store_sk").alias("store_count"),
            count_distinct("item_sk").alias("item_count"),
        )
    )
    return number_rows(promotions, [desc("net_profit"), "promo_sk"])


def ticket_statistics_per_store(sales: DataFrame) -> DataFrame:
    """Compute each store's ticket count, mean lines per ticket, and median and maximum ticket value.

    The median is exact and uses the lower middle value for even counts. It is derived from a cumulative count
    over distinct values, so no task has to hold all of a store's tickets.
    """
    tickets = (
        select_sale_lines(sales, ["store_sk", "ticket_number", "net_paid"])
        .groupBy("store_sk", "ticket_number")
        .agg(count("*").alias("lines"), F.sum("net_paid").alias("value"))
    )
    histogram = tickets.groupBy("store_sk", "value").agg(
        count("*").alias("tickets"), F.sum("lines").alias("lines")
    )
    return (
        running_total(histogram, "tickets", ["value"], ["store_sk"])
        .groupBy("store_sk")
        .agg(
            F.sum("tickets").alias("ticket_count"),
            (F.sum("lines") / F.sum("tickets")).alias("mean_lines"),
            F.min(when(col("running") * 2 >= col("total"), col("value"))).alias(
                "median_value"
            ),
            F.max("value").alias("max_value"),
        )
    )


def household_revenue(sales: DataFrame) -> DataFrame:
    """Return each customer with their household's key, size and revenue.

    A household is a connected component of customers linked by shared addresses. It is identified by
    its smallest customer key.
    """
    lines = select_sale_lines(sales, ["customer_sk"], optional=["addr_sk", "net_paid"])
    customer_address_totals = checkpoint(
        sum_by_keys(lines, ["customer_sk", "addr_sk"], "net_paid")
    )
    # Linking each resident to the address's lowest customer key gives the same components as linking all pairs.
    residents = customer_address_totals.filter("addr_sk IS NOT NULL")
    representatives = residents.groupBy("addr_sk").agg(F.min("customer_sk").alias("b"))
    edges = join_lookup(residents, representatives, ["addr_sk"]).selectExpr(
        "customer_sk AS a", "b"
    )
    customers = checkpoint(
        roll_up_totals(customer_address_totals, ["customer_sk"], "net_paid")
        .join(
            connected_components(edges).withColumnRenamed("node", "customer_sk"),
            "customer_sk",
            "left",
        )
        .withColumn("component", coalesce("component", "customer_sk"))
    )
    households = customers.groupBy("component").agg(
        F.min("customer_sk").alias("household_sk"),
        count("*").alias("household_size"),
        coalesce(F.sum("net_paid"), lit(0))
        .cast(MONEY_TOTAL)
        .alias("household_net_paid"),
    )
    return join_lookup(customers, households, ["component"]).drop(
        "component", "net_paid"
    )
