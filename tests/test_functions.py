import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from tests.support import collect_rows, settings
from tillrank.functions import days
from tillrank.functions.formats import delimited_line, format_money, label_key
from tillrank.functions.pairs import explode_pairs, pack_pairs
from tillrank.functions.parsing import parse_field
from tillrank.schemas import DATE, INT, KEY, MONEY, TEXT


def parse_all(spark, raw_values, data_type, strict=False):
    raw_df = spark.createDataFrame([(text,) for text in raw_values], "text string")
    return [
        row[0]
        for row in raw_df.select(parse_field("text", data_type, strict)).collect()
    ]


# Synthetic field values, many of them intentionally malformed.
CASES = [
    (
        INT,
        {
            "007": 7,
            "+5": 5,
            "-0": 0,
            "2147483647": 2**31 - 1,
            "2147483648": None,
            "1.0": None,
            " 7": None,
        },
    ),
    (
        INT,
        {
            "": None,
            None: None,
            "7\n": None,
            "7\u0085": None,
            "٧": None,
            '"7"': None,
            "1e2": None,
        },
    ),
    (
        KEY,
        {
            "-9223372036854775808": -(2**63),
            "9223372036854775808": None,
            "0" * 50 + "1": 1,
        },
    ),
    (
        MONEY,
        {
            "12": Decimal("12.00"),
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "12,50": None,
        },
    ),
    (
        MONEY,
        {
            "99999.994": Decimal("99999.99"),
            "99999.995": None,
            ".5": None,
            "5.": None,
            "NaN": None,
        },
    ),
    (
        DATE,
        {
            "2000-02-29": date(2000, 2, 29),
            "2001-02-29": None,
            "2001-2-3": None,
            "2001-02-03 10:00": None,
        },
    ),
    (TEXT, {"": None, " a ": " a ", "\\N": "\\N", '"open': '"open'}),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type, expected", CASES)
def test_parse_field_accepts_only_well_formed_values(spark, ansi, data_type, expected):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_all(spark, expected, data_type) == list(expected.values())


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text("0011599+-., e", max_size=9), min_size=50, max_size=100
    )
)
def test_money_parsing_matches_python_decimal(spark, raw_values):
    def reference_parse(text):
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
            return None
        amount = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=20)
        )
        return amount if abs(amount) < 100_000 else None

    assert parse_all(spark, raw_values, MONEY) == [
        reference_parse(text) for text in raw_values
    ]


def test_strict_mode_raises_only_on_malformed_fields(spark):
    assert parse_all(spark, ["5", "", None], INT, strict=True) == [5, None, None]
    with pytest.raises(SparkRuntimeException, match="unreadable int field: N/A"):
        parse_all(spark, ["5", "N/A"], INT, strict=True)


def test_parse_field_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="double"):
        parse_field("text", DoubleType())


def test_format_money_uses_two_decimals_and_no_exponent(spark):
    amounts = spark.sql("VALUES (2.0104891197E9D), (0.5D), (-12D), (0D), (NULL)").toDF(
        "amount"
    )
    assert collect_rows(amounts.select(format_money("amount"))) == [
        ("2010489119.70",),
        ("0.50",),
        ("-12.00",),
        ("0.00",),
        (None,),
    ]


def test_label_key_returns_null_for_null_key(spark):
    keys = spark.sql("VALUES (92), (NULL)").toDF("key")
    assert collect_rows(keys.select(label_key("ss_store_sk_", "key"))) == [
        ("ss_store_sk_92",),
        (None,),
    ]


def test_delimited_line_writes_nulls_as_empty_fields(spark):
    df = spark.sql(
        "SELECT int(NULL) AS a, 7 AS b, CAST(0.5 AS decimal(7,2)) AS c, int(NULL) AS d"
    )
    lines = df.select(
        delimited_line(df.schema, "|"), delimited_line(df.schema, "|", closed=True)
    )
    assert collect_rows(lines) == [("|7|0.50|", "|7|0.50||")]


def test_pack_and_explode_pairs_round_trip(spark):
    entries = [(9, 2), (10, -2), (2**40, 0), (9, 15)]
    entries_df = spark.createDataFrame(
        [(entries,)], "entries array<struct<item_sk:bigint,quantity:int>>"
    )
    packed_df = entries_df.select(pack_pairs(col("entries")).alias("pairs"))
    assert collect_rows(packed_df) == [(f"9,2|10,-2|{2**40},0|9,15|",)]
    assert collect_rows(explode_pairs(packed_df)) == [
        (pos, *entry) for pos, entry in enumerate(entries, 1)
    ]


def test_explode_pairs_keeps_malformed_entries_and_drops_empty_entries(spark):
    # Synthetic, intentionally malformed lists.
    packed_df = spark.sql(
        "VALUES ('|3,4||5|1,2,3|x,6|7, 8'), (''), ('||'), (NULL)"
    ).toDF("pairs")
    assert collect_rows(explode_pairs(packed_df)) == [
        (1, 3, 4),
        (2, None, None),
        (3, None, None),
        (4, None, 6),
        (5, 7, None),
    ]


def test_date_key_functions_ignore_session_time_zone(spark):
    # Daylight saving time began in New York on this Sunday, skipping from 02:00 to 03:00.
    sale = spark.sql("SELECT 2452372 AS day, 9000 AS time")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        date_parts = sale.select(
            days.month_start("day"),
            days.weekday_no("day"),
            days.hour_of_day("time"),
            days.sale_timestamp("day", "time"),
        )
        assert collect_rows(date_parts) == [
            (date(2002, 4, 1), 7, 2, datetime(2002, 4, 7, 2, 30))
        ]
