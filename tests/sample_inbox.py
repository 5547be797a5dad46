"""A small inbox for end-to-end job tests. All data, including the malformed values, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime
from itertools import groupby

from cratewise.columns import SOURCE_FIELDS
from cratewise.runtime import create_literal_df
from cratewise.sources.inbox import Inbox
from tests.support import DEFAULT_RAW_ROW, REPLY_SCHEMA, month, make_raw_lines

NUM_MONTHS = 16
NUM_SUPPLIERS = 24

EDGE_CASE_ROWS = [
    {"calendar_year": None},
    {"calendar_year": "FY2020"},
    {"cal_month_num": "13"},
    {"cal_month_num": "3.5"},
    {
        "calendar_year": " 2020.0\t",
        "cal_month_num": "+03",
        "supplier": None,
        "item_type": "\u00a0",
    },
    {
        "supplier": "supplier 01",
        "item_code": "007",
        "rtl_sales": "NaN",
        "whs_sales": "1e7",
    },
    {
        "supplier": "\u3000SUPPLIER 01\n",
        "item_code": "7",
        "rtl_sales": "-0.0",
        "rtl_transfers": "0.00005",
    },
    {
        "supplier": "OTHER",
        "item_description": 'say "when", \\ then\nstop',
        "rtl_sales": "-4",
    },
    {"supplier": "NA", "rtl_sales": "3"},
    {"supplier": "NA", "rtl_sales": "3.00", "item_description": "relabelled"},
    {"supplier": "NA", "rtl_sales": "-3"},
    {
        "supplier": "LEAVER",
        "calendar_year": "2021",
        "cal_month_num": "4",
        "item_type": "READY-MIXED",
    },
    {"supplier": "NA", "item_type": "READY MIXED", "rtl_sales": "1,204.50"},
]


def generate_sales_rows(months: range, seed: int) -> list[dict]:
    """Generate sales with a per-supplier baseline, mild seasonality and low noise, so lag features are predictive."""
    rng, rows = random.Random(seed), []
    for period_date in map(month, months):
        for supplier_id in range(1, NUM_SUPPLIERS + 1):
            for item_index in range(1 + supplier_id % 3):
                retail_sales = (
                    15
                    * supplier_id
                    * (1 + 0.1 * math.sin(period_date.month))
                    * rng.uniform(0.95, 1.05)
                )
                rows.append(
                    {
                        "calendar_year": str(period_date.year),
                        "cal_month_num": str(period_date.month),
                        "supplier": f"SUPPLIER {supplier_id:02d}",
                        "item_code": f"{supplier_id}{item_index}",
                        "item_type": ("WINE", "BEER")[item_index % 2],
                        "rtl_sales": f"{retail_sales:.2f}",
                        "rtl_transfers": f"{rng.uniform(0, 20):.2f}",
                        "whs_sales": str(
                            rng.randrange(5) + 300 * (supplier_id % 4 == 0)
                        ),
                    }
                )
    return rows


SALES = generate_sales_rows(range(1, NUM_MONTHS + 1), seed=1) + EDGE_CASE_ROWS * 2

# Incremental batch that restates the last month without LEAVER and adds the next month and a new supplier.
DELIVERY = [
    *generate_sales_rows(range(NUM_MONTHS, NUM_MONTHS + 2), seed=2),
    {
        "supplier": "NEWCOMER",
        "calendar_year": "2021",
        "cal_month_num": "5",
        "item_type": "PERRY",
    },
    {"calendar_year": "n/a"},
]

COLUMNS = [
    {
        "name": "Year",
        "fieldName": "calendar_year",
        "dataTypeName": "number",
        "position": 1,
    },
    {"name": "Note"},
]


def _make_sales_responses() -> list[tuple]:
    """Build a truncated API response and a successful retry for each run of ``SALES`` rows with the same period."""
    records = [
        {name: (DEFAULT_RAW_ROW | row)[name] for name in SOURCE_FIELDS} for row in SALES
    ]
    pages = groupby(
        records, lambda record: (record["calendar_year"], record["cal_month_num"])
    )
    responses = []
    for request_id, (_, page) in enumerate(pages):
        body = json.dumps(list(page))
        responses.append(
            (2 * request_id, request_id, 2020, 1, datetime(2021, 6, 1), 200, body[:-1])
        )
        responses.append(
            (2 * request_id + 1, request_id, 2020, 1, datetime(2021, 6, 2), 200, body)
        )
    return responses


def populate_inbox(inbox: Inbox) -> Inbox:
    """Write the sample tables to the inbox."""
    spark = inbox.spark
    metadata = [
        (1, 1, 2020, 1, datetime(2021, 1, 1), 200, json.dumps(COLUMNS, indent=2))
    ]
    tables = {
        "sales_raw": make_raw_lines(spark, SALES),
        "sales_update": make_raw_lines(spark, DELIVERY),
        "sales_replies": create_literal_df(
            spark, _make_sales_responses(), REPLY_SCHEMA
        ),
        "metadata_replies": create_literal_df(spark, metadata, REPLY_SCHEMA),
    }
    for name, df in tables.items():
        inbox.add(name, df.coalesce(1))
    return inbox
