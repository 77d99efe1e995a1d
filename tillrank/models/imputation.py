"""Impute the missing amounts and store keys that cause reports to drop a sale.

Both models train only on complete rows up to ``last_training_day`` and score all other rows.
Those include later rows with known values, so each result contains a holdout set for measuring accuracy.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
)

from tillrank.measures import select_sale_lines
from tillrank.models.closures import has_closed
from tillrank.operators.aggregates import sum_by_keys
from tillrank.operators.joins import join_broadcast, join_lookup
from tillrank.operators.ranking import first_per_key
from tillrank.workspace import checkpoint, written

# Promotions with fewer training lines than this fall back to the ratio across all promotions.
MIN_PROMOTION_LINES = 3


def estimate_missing_net_paid(sales: DataFrame, last_training_day: int) -> DataFrame:
    """Estimate ``net_paid`` as quantity times list price times the typical paid-to-list ratio.

    The ratio is the median for the line's promotion, falling back to that of all promoted or non-promoted lines.
    """
    output_cols = ["ticket_number", "item_sk", "quantity", "list_price", "net_paid"]
    lines = select_sale_lines(
        sales,
        ["quantity", "list_price"],
        optional=["ticket_number", "item_sk", "net_paid", "sold_date_sk", "promo_sk"],
    ).withColumns(
        {
            "at_list": expr("quantity * double(list_price)"),
            "is_promoted": expr("promo_sk IS NOT NULL"),
        }
    )
    is_training = (
        col("net_paid").isNotNull() & (col("sold_date_sk") <= last_training_day)
    ).eqNullSafe(True)

    # Fit both levels of the model in one pass. The two rows with a null promotion key hold the fallback ratios.
    paid_ratios = checkpoint(
        lines.filter(is_training)
        .filter("at_list <> 0")
        .withColumn("promo_sk", explode(array_distinct(array(lit(None), "promo_sk"))))
        .groupBy("is_promoted", "promo_sk")
        .agg(
            count("*").alias("lines"),
            expr("percentile_approx(net_paid / at_list, 0.5, 1000) AS share"),
        )
    )
    fallback_ratios = paid_ratios.filter("promo_sk IS NULL").selectExpr(
        "is_promoted", "share AS general_share"
    )
    promotion_ratios = paid_ratios.filter(col("lines") >= MIN_PROMOTION_LINES).select(
        "promo_sk", "share"
    )
    estimate = col("at_list") * coalesce("share", "general_share", lit(1.0))
    return (
        join_broadcast(
            lines.filter(~is_training), promotion_ratios, ["promo_sk"], "left"
        )
        .join(broadcast(fallback_ratios), "is_promoted", "left")
        .select(*output_cols, estimate.alias("estimate"))
    )


def predict_missing_store(sales: DataFrame, last_training_day: int) -> DataFrame:
    """Predict a ticket's store as its customer's most visited store, preferring stores that are still open.

    Ties are broken by store ticket count, and unknown or new customers default to the busiest store. A ticket's
    store, customer and date are the minimum values across its lines.
    """
    ticket_cols = ["store_sk", "customer_sk", "sold_date_sk"]
    lines = select_sale_lines(sales, ["ticket_number"], optional=ticket_cols)
    tickets = written(
        lines.groupBy("ticket_number").agg(
            *(F.min(name).alias(name) for name in ticket_cols)
        ),
        "tickets",
    )
    is_training = (
        col("store_sk").isNotNull() & (col("sold_date_sk") <= last_training_day)
    ).eqNullSafe(True)

    training_tickets = tickets.filter(is_training).withColumn("tickets", lit(1))
    store_stats = checkpoint(
        sum_by_keys(training_tickets, ["store_sk", "sold_date_sk"], "tickets")
        .groupBy("store_sk")
        .agg(
            F.sum("tickets").alias("store_tickets"),
            has_closed("sold_date_sk", last_training_day).alias("is_closed"),
        )
    )
    volume_order = [desc("store_tickets"), "store_sk"]
    visits = join_broadcast(
        sum_by_keys(training_tickets, ["customer_sk", "store_sk"], "tickets"),
        store_stats,
        ["store_sk"],
    )
    preferred_stores = first_per_key(
        visits, ["customer_sk"], ["is_closed", desc("tickets"), *volume_order]
    ).selectExpr("customer_sk", "store_sk AS favourite")
    default_store = (
        store_stats.orderBy("is_closed", *volume_order)
        .limit(1)
        .select("store_sk")
        .scalar()
    )
    return join_lookup(
        tickets.filter(~is_training), preferred_stores, ["customer_sk"], "left"
    ).select(
        "ticket_number",
        "store_sk",
        coalesce("favourite", default_store).alias("predicted_store_sk"),
    )
