"""Generate a small synthetic warehouse covering the edge cases that the schema allows.

Values are low-cardinality to produce tied totals and duplicate keys. Every column has nulls, the store, item,
customer, address and ticket columns each have a hot key with a third of the rows, and the text files are
deliberately corrupted.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table
from tillrank.schemas import STORE, STORE_SALES, TABLES

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

# Dates on both sides of each standard period boundary, a few ordinary dates, and invalid keys.
DATE_KEYS = [
    2450814,
    2450815,
    2451145,
    2451146,
    2451391,
    2451392,
    2451545,
    2451552,
    2451560,
    2451572,
    2451580,
]
DATE_KEYS += [
    2451894,
    2451895,
    2451910,
    2451911,
    2452268,
    2452269,
    2452275,
    2452315,
    2452640,
    2452641,
    2452816,
]
DATE_KEYS += [0, 20011224, INT_MIN, INT_MAX]
AMOUNTS = ["0.00", "0.50", "1.00", "1.00", "2.00", "2.00", "-1.00", "-2.00"] * 8 + [
    "99999.99",
    "-99999.99",
]
FILE_NAMES = ["a.dat", "b c+%41.dat", "007", "_late.gz", ".hidden", "day [1]:{2}*"]
MALFORMED_FIELDS = [
    "N/A",
    "\\N",
    "12,50",
    " 7",
    "7 ",
    '"7"',
    "1e2",
    ".5",
    "5.",
    "+",
    "--1",
    "0x1F",
    "7\t",
    "7 ",
]
MALFORMED_FIELDS += [
    "٧",
    "007",
    "+5",
    "1.005",
    "-1.005",
    "99999.995",
    "2147483648",
    "9223372036854775808",
    "9" * 50,
]
MALFORMED_FIELDS += [
    "2001-02-29",
    "2001-2-3",
    "0000-01-01",
    "0" * 45 + "1",
    "0." + "4" * 45,
]


def write_edge_case_warehouse(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {
        "store_sales": _with_duplicates(rng, [_random_sale(rng) for _ in range(900)]),
        "store": _with_duplicates(rng, [_random_store(rng) for _ in range(30)]),
        "store_sales_text": [
            {"line_id": i, "file_name": rng.choice(FILE_NAMES), "line": line}
            for i, line in enumerate(_lines(rng, STORE_SALES.names, _random_sale, 500))
        ],
        "store_text": [
            {"line_no": -i, "line": line}
            for i, line in enumerate(_lines(rng, STORE.names, _random_store, 60))
        ],
        "store_sales_feed": _with_duplicates(
            rng,
            [
                {
                    "message_id": i,
                    "sent_at": _random_timestamp(rng),
                    **_random_sale(rng),
                }
                for i in range(500)
            ],
        ),
        "store_sales_corrections": _with_duplicates(
            rng,
            [
                {
                    "correction_id": i,
                    "issued_at": _random_timestamp(rng),
                    "voided": rng.random() < 0.3,
                    **_random_sale(rng),
                }
                for i in range(200)
            ],
        ),
        "store_item_lists": [_random_item_list(rng, i) for i in range(60)],
        "report_requests": [_random_request(rng, i) for i in range(60)],
    }
    return _write_tables(output_dir, tables)


def write_empty_warehouse(output_dir: Path) -> str:
    return _write_tables(output_dir, {name: [] for name in TABLES})


def _write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(TABLES[name], rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _choice_or_null(rng, values):
    return None if rng.random() < 0.08 else rng.choice(values)


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else _choice_or_null(rng, values)


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_sale(rng):
    amounts = {
        name.removeprefix("ss_"): _choice_or_null(rng, AMOUNTS)
        for name in STORE_SALES.names[11:]
    }
    sale = amounts | {
        "sold_date_sk": _choice_or_null(rng, DATE_KEYS),
        "sold_time_sk": _choice_or_null(
            rng, [-1, 0, 3599, 3600, 43200, 54000, 70000, 86399, 86400]
        ),
        "item_sk": _skewed_choice(
            rng, [9, 10, -1, 0, LONG_MIN, LONG_MAX, *range(60, 160)]
        ),
        "customer_sk": _skewed_choice(rng, [1, LONG_MAX, *range(100, 300)]),
        "addr_sk": (
            _skewed_choice(rng, [1, *range(100, 900)]) if rng.random() < 0.5 else None
        ),
        "store_sk": _skewed_choice(rng, [9, 10, -1, 0, LONG_MAX, *range(20, 32)]),
        "promo_sk": _choice_or_null(rng, [None, None, 1, 2, 3]),
        "ticket_number": _skewed_choice(rng, [1, LONG_MAX, *range(100, 220)]),
        "quantity": _choice_or_null(rng, [-2, -1, 0, 1, 1, 2, 3] * 10 + [INT_MAX]),
    }
    if sale["store_sk"] == 20:
        sale |= {"net_paid": None, "quantity": None}
    return sale


def _random_store(rng):
    dates = [date(1998, 1, 1), date(2000, 1, 1), date(2000, 12, 31), date(2001, 1, 1)]
    return {
        "store_sk": _choice_or_null(rng, [9, 10, -1, LONG_MAX, *range(18, 28)]),
        "store_id": _choice_or_null(rng, ["A", "a", "A ", "É", "B"]),
        "rec_start_date": _choice_or_null(rng, dates),
        "rec_end_date": _choice_or_null(rng, [None, *dates]),
        "store_name": _choice_or_null(
            rng, ["Zed", "abc", "Émile", "\U0001f3ea", "Ａ", '"Quoted']
        ),
        "floor_space": _choice_or_null(rng, [None, 0, -5, 100, 100, 200, INT_MAX]),
        "division_id": _choice_or_null(rng, [1, 2]),
        "company_id": _choice_or_null(rng, [1, 2]),
        "city": _choice_or_null(rng, ["Here", "There"]),
        "state": _choice_or_null(rng, ["XQ", " xq ", "", "  ", "ß", "é", "\txq"]),
        "tax_percentage": _choice_or_null(rng, ["8.25", "0.00"]),
    }


def _lines(rng, columns, make_row, count):
    lines = ["", "|", "|" * len(columns), "|".join(columns)]
    for _ in range(count):
        row = make_row(rng)
        values = (row.get(column.partition("_")[2]) for column in columns)
        fields = [
            (
                rng.choice(MALFORMED_FIELDS)
                if rng.random() < 0.03
                else "" if v is None else str(v)
            )
            for v in values
        ]
        line = "|".join(fields) + rng.choice(["|"] * 6 + ["", "", "||", "|x"])
        lines.append(
            rng.choice([line] * 12 + [line[: rng.randrange(len(line))], line * 40])
        )
    return _with_duplicates(rng, lines)


def _random_timestamp(rng):
    """Return a time on a half-hour boundary or a microsecond later, so gaps and delays hit their thresholds exactly."""
    offset = timedelta(
        minutes=30 * rng.randrange(200), microseconds=rng.choice([0, 0, 1])
    )
    return rng.choice([datetime(2002, 12, 31)] * 9 + [datetime(1969, 12, 30)]) + offset


def _random_item_list(rng, list_id):
    entries = [
        "3,4",
        "007,+5",
        "9,-1",
        "",
        "1",
        "1,2,3",
        ",",
        "4,",
        " 4,5",
        "5,2147483648",
        "9" * 20 + ",1",
    ]
    pairs = "|".join(rng.choices(entries, k=rng.randrange(6))) + rng.choice(["", "|"])
    return {
        "list_id": list_id,
        "store_sk": _choice_or_null(rng, [9]),
        "sold_date_sk": _choice_or_null(rng, DATE_KEYS),
        "pairs": _choice_or_null(rng, [pairs]),
    }


def _random_request(rng, request_id):
    limits = [-1, 0, 1, 2, 3, 5, 1500, INT_MAX]
    return {
        "request_id": request_id,
        "k": _choice_or_null(rng, limits),
        "m": _choice_or_null(rng, limits),
        "start_date_sk": _choice_or_null(rng, [INT_MIN, 2451146] * 8 + DATE_KEYS),
        "end_date_sk": _choice_or_null(rng, [INT_MAX, 2452268] * 8 + DATE_KEYS),
    }
