"""A small hand-made CRM data set whose results were worked out by hand.

All rows are made up for the tests. Customer 2 loses deduplication to 1
(same email after normalisation) and 3 loses to 4 (NULL created_at sorts
last). Interactions sit on the 90- and 180-day cutoffs and on campaign
boundaries; transactions put services 0, 365 and 366 days after a first
purchase and include zero, negative and NULL amounts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from crmlens.sources.tables import RAW_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


CUSTOMERS = [
    (1, "ana@example.com", "(11) 98765-4321", ts("2020-01-01"), d("1985-03-02"), "SP", "premium"),
    (2, " ANA@Example.com ", "11987654321", ts("2021-01-01"), d("1985-03-02"), "SP", "premium"),
    (3, "bia@example.com", "1234", None, d("1990-07-15"), "SP", "standard"),
    (4, "bia@example.com", "+55 11 98765-4321", ts("2022-01-01"), d("1990-07-15"), "SP", "standard"),
    (5, "caio@example.com", None, ts("2020-05-05"), None, "SP", "fleet"),
    (6, "davi@example.com", "21 91234 5678", ts("2020-06-06"), d("1970-01-01"), "SP", "fleet"),
    (7, "eva@example.com", "31912345678", ts("2020-07-07"), d("2000-12-31"), "SP", "standard"),
    (8, "fabi@example.com", None, ts("2020-08-08"), d("1999-09-09"), "RJ", "premium"),
]

INTERACTIONS = [
    (1, 1, ts("2024-03-03 00:00:00"), "email", 1, "interested", 60.0),
    (2, 1, ts("2024-03-31 00:00:00"), "phone", 1, "no_answer", -5.0),
    (3, 1, ts("2024-03-31 09:00:00"), "email", 1, "interested", 0.0),
    (4, 2, ts("2024-05-01 00:00:00"), "email", 1, "interested", 30.0),
    (5, 4, ts("2023-12-04 00:00:00"), "sms", 2, None, 10.0),
    (6, 5, ts("2023-12-03 18:00:00"), "phone", None, "interested", None),
    (7, 6, ts("2024-06-01 06:00:00"), "phone", None, "no_answer", 20.0),
    (8, 99, ts("2024-05-01 00:00:00"), "email", 1, "interested", 15.0),
]

TRANSACTIONS = [
    (1, ts("2023-01-01"), "purchase", "100.00"),
    (1, ts("2023-01-01"), "service", "10.00"),
    (1, ts("2024-01-01"), "service", "10.00"),
    (1, ts("2024-01-11"), "service", "10.00"),
    (1, ts("2024-05-01"), "purchase", "0.00"),
    (2, ts("2023-06-01"), "purchase", "999.00"),
    (4, ts("2023-01-01"), "purchase", "100.00"),
    (4, ts("2024-01-02"), "service", "10.00"),
    (5, ts("2023-02-01"), "purchase", "80.00"),
    (5, ts("2023-03-01"), "purchase", "-30.00"),
    (6, ts("2023-02-01"), "purchase", "80.00"),
    (7, ts("2023-02-01"), "purchase", "50.00"),
    (7, ts("2023-03-01"), "purchase", None),
    (8, ts("2024-05-20"), "test_drive", "0.00"),
    (99, ts("2023-01-01"), "purchase", "500.00"),
]

CAMPAIGNS = [
    (1, "spring", "email", ts("2024-03-03"), ts("2024-03-31")),
    (2, "winter", "sms", ts("2023-12-01"), ts("2023-12-31")),
    (3, "flyer", "print", ts("2024-01-01"), ts("2024-01-31")),
    (4, "april", "email", ts("2024-04-01"), ts("2024-04-30")),
]


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    received = ts("2024-07-01")
    ix = [(*row, None, received) for row in INTERACTIONS]
    tx = [
        (i + 1, cid, when, kind, Decimal(amount) if amount is not None else None, received)
        for i, (cid, when, kind, amount) in enumerate(TRANSACTIONS)
    ]
    return {
        "raw_customers": spark.createDataFrame(CUSTOMERS, RAW_SCHEMAS["raw_customers"]),
        "raw_interactions": spark.createDataFrame(ix, RAW_SCHEMAS["raw_interactions"]),
        "raw_transactions": spark.createDataFrame(tx, RAW_SCHEMAS["raw_transactions"]),
        "raw_campaigns": spark.createDataFrame(CAMPAIGNS, RAW_SCHEMAS["raw_campaigns"]),
    }
