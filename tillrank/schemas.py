"""Table schemas for the retail warehouse. All columns are nullable, and key constraints are not enforced."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
RATE = DecimalType(5, 2)
MONEY = DecimalType(7, 2)
MONEY_TOTAL = DecimalType(17, 2)


def _columns(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# The TPC-DS store_sales schema, in source file field order.
STORE_SALES = StructType(
    _columns(
        ss_sold_date_sk=INT,
        ss_sold_time_sk=INT,
        ss_item_sk=KEY,
        ss_customer_sk=KEY,
        ss_cdemo_sk=KEY,
        ss_hdemo_sk=KEY,
        ss_addr_sk=KEY,
        ss_store_sk=KEY,
        ss_promo_sk=KEY,
        ss_ticket_number=KEY,
        ss_quantity=INT,
        ss_wholesale_cost=MONEY,
        ss_list_price=MONEY,
        ss_sales_price=MONEY,
        ss_ext_discount_amt=MONEY,
        ss_ext_sales_price=MONEY,
        ss_ext_wholesale_cost=MONEY,
        ss_ext_list_price=MONEY,
        ss_ext_tax=MONEY,
        ss_coupon_amt=MONEY,
        ss_net_paid=MONEY,
        ss_net_paid_inc_tax=MONEY,
        ss_net_profit=MONEY,
    )
)

# The TPC-DS store schema, in source file field order.
STORE = StructType(
    _columns(
        s_store_sk=KEY,
        s_store_id=TEXT,
        s_rec_start_date=DATE,
        s_rec_end_date=DATE,
        s_closed_date_sk=INT,
        s_store_name=TEXT,
        s_number_employees=INT,
        s_floor_space=INT,
        s_hours=TEXT,
        s_manager=TEXT,
        s_market_id=KEY,
        s_geography_class=TEXT,
        s_market_desc=TEXT,
        s_market_manager=TEXT,
        s_division_id=KEY,
        s_division_name=TEXT,
        s_company_id=KEY,
        s_company_name=TEXT,
        s_street_number=TEXT,
        s_street_name=TEXT,
        s_street_type=TEXT,
        s_suite_number=TEXT,
        s_city=TEXT,
        s_county=TEXT,
        s_state=TEXT,
        s_zip=TEXT,
        s_country=TEXT,
        s_gmt_offset=RATE,
        s_tax_percentage=RATE,
    )
)

SALES_FEED = StructType(
    _columns(message_id=KEY, sent_at=TIMESTAMP) + STORE_SALES.fields
)

SALES_CORRECTIONS = StructType(
    _columns(correction_id=KEY, issued_at=TIMESTAMP, voided=BooleanType())
    + STORE_SALES.fields
)

TABLES = {
    "store_sales": STORE_SALES,
    "store": STORE,
    "store_sales_feed": SALES_FEED,
    "store_sales_corrections": SALES_CORRECTIONS,
    "store_sales_text": StructType(_columns(line_id=KEY, file_name=TEXT, line=TEXT)),
    "store_text": StructType(_columns(line_no=KEY, line=TEXT)),
    "store_item_lists": StructType(
        _columns(list_id=KEY, store_sk=KEY, sold_date_sk=INT, pairs=TEXT)
    ),
    "report_requests": StructType(
        _columns(request_id=KEY, k=INT, m=INT, start_date_sk=INT, end_date_sk=INT)
    ),
}
