"""Store revenue analysis: price-volume decomposition between two periods, and refund-to-purchase matching."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    last,
    struct,
    when,
)

from tillrank.functions.days import DayRange
from tillrank.measures import all_not_null, select_sale_lines
from tillrank.operators.joins import join_broadcast, join_lookup
from tillrank.operators.ranking import first_per_key
from tillrank.schemas import MONEY_TOTAL
from tillrank.workspace import written

_CUSTOMER_ITEM_KEYS = ["customer_sk", "item_sk"]
_CUSTOMER_ITEM_DATE_KEYS = [*_CUSTOMER_ITEM_KEYS, "sold_date_sk"]
_REFUND_COLUMNS = [
    "ticket_number",
    "item_sk",
    "customer_sk",
    "store_sk",
    "sold_date_sk",
    "net_paid",
]


def explain_revenue_change(
    sales: DataFrame, before: DayRange, after: DayRange
) -> DataFrame:
    """Decompose each store's revenue change between two periods into five additive effects.

    For an item with a positive quantity in both periods, the quantity change at the earlier price is the
    ``volume_effect`` and the remainder is the ``price_effect``. An item with a positive quantity in only one
    period is new or lost. All other items, such as those with only returns, make up the ``other_effect``.
    """
    period_filters = {
        "before": before.holds("sold_date_sk"),
        "after": after.holds("sold_date_sk"),
    }
    agg_exprs = [
        F.sum(when(in_period, col(measure)).otherwise(0)).alias(f"{measure}_{period}")
        for period, in_period in period_filters.items()
        for measure in ("quantity", "net_paid")
    ]
    lines = select_sale_lines(
        sales, ["store_sk", "item_sk", "quantity", "net_paid", "sold_date_sk"]
    )
    item_totals = (
        lines.filter(period_filters["before"] | period_filters["after"])
        .groupBy("store_sk", "item_sk")
        .agg(*agg_exprs)
    )

    change = col("net_paid_after") - col("net_paid_before")
    sold_before = col("quantity_before") > 0
    sold_after = col("quantity_after") > 0
    volume_effect = expr(
        "(quantity_after - quantity_before) * double(net_paid_before) / quantity_before"
    )

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return item_totals.groupBy("store_sk").agg(
        F.sum(change).cast(MONEY_TOTAL).alias("net_paid_change"),
        sum_if(sold_before & sold_after, volume_effect).alias("volume_effect"),
        sum_if(sold_before & sold_after, change - volume_effect).alias("price_effect"),
        sum_if(~sold_before & sold_after, change)
        .cast(MONEY_TOTAL)
        .alias("new_item_effect"),
        sum_if(sold_before & ~sold_after, change)
        .cast(MONEY_TOTAL)
        .alias("lost_item_effect"),
        sum_if(~sold_before & ~sold_after, change)
        .cast(MONEY_TOTAL)
        .alias("other_effect"),
    )


def match_refunds_to_purchases(sales: DataFrame) -> DataFrame:
    """As-of join each refund to the customer's latest purchase of the item on or before the refund date.

    Adds the purchase's day, ticket and store. Same-day ties go to the highest ticket, then the lowest store. Both
    sides are first deduplicated by customer, item and day, which limits skew from hot keys such as house accounts.
    """
    refunds = written(
        select_sale_lines(
            sales.filter("ss_quantity < 0"), [], optional=_REFUND_COLUMNS
        ),
        "refunds",
    )
    refund_keys = (
        refunds.filter(all_not_null(_CUSTOMER_ITEM_DATE_KEYS, prefix=""))
        .select(*_CUSTOMER_ITEM_DATE_KEYS)
        .distinct()
    )
    purchases = select_sale_lines(
        sales.filter("ss_quantity > 0"),
        _CUSTOMER_ITEM_DATE_KEYS,
        optional=["ticket_number", "store_sk"],
    )
    candidates = join_broadcast(
        purchases,
        refund_keys.select(*_CUSTOMER_ITEM_KEYS).distinct(),
        _CUSTOMER_ITEM_KEYS,
        "left_semi",
    )
    daily_purchases = first_per_key(
        candidates,
        _CUSTOMER_ITEM_DATE_KEYS,
        [desc_nulls_last("ticket_number"), asc_nulls_last("store_sk")],
    )
    as_of_window = Window.partitionBy(*_CUSTOMER_ITEM_KEYS).orderBy("sold_date_sk")
    matches = (
        daily_purchases.select(
            *_CUSTOMER_ITEM_DATE_KEYS,
            struct("sold_date_sk", "ticket_number", "store_sk").alias("purchase"),
        )
        .unionByName(refund_keys, allowMissingColumns=True)
        .withColumn("match", last("purchase", ignorenulls=True).over(as_of_window))
        .filter("purchase IS NULL")
    )
    return join_lookup(refunds, matches, _CUSTOMER_ITEM_DATE_KEYS, "left").selectExpr(
        *_REFUND_COLUMNS,
        "match.sold_date_sk AS purchase_date_sk",
        "match.ticket_number AS purchase_ticket_number",
        "match.store_sk AS purchase_store_sk",
    )
