"""Parse pipe-delimited sales and store files, extracting only the fields that a job needs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillrank.functions.days import DayRange
from tillrank.schemas import STORE, STORE_SALES
from tillrank.sources.delimited import parse_fields, get_field_specs

# Sales columns that each report needs in addition to the date key.
STORE_REVENUE_COLUMNS = ["ss_store_sk", "ss_net_paid"]
ITEM_UNIT_COLUMNS = ["ss_item_sk", "ss_store_sk", "ss_quantity"]
DAY_REVENUE_COLUMNS = ["ss_net_paid_inc_tax"]
ALL_REPORT_COLUMNS = sorted(
    {*STORE_REVENUE_COLUMNS, *ITEM_UNIT_COLUMNS, *DAY_REVENUE_COLUMNS}
)

FLOOR_SPACE_FIELDS = get_field_specs(STORE, ["s_store_sk", "s_floor_space"])


def parse_sales_in_range(
    lines: DataFrame, days: DayRange, columns: Sequence[str]
) -> DataFrame:
    """Parse the date key and ``columns`` of the sales within ``days`` from a batch or streaming DataFrame of lines.

    The date key is the first field, so out-of-range lines are filtered out after parsing only a few bytes.
    """
    with_date_df = parse_fields(
        lines.select("value"), get_field_specs(STORE_SALES, ["ss_sold_date_sk"])
    )
    return parse_fields(
        with_date_df.filter(days.holds("ss_sold_date_sk")),
        get_field_specs(STORE_SALES, columns),
    ).drop("value")
