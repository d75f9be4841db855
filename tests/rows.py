"""Builders of small payment tables for tests.

All payees, payment ids, codes and funding accounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from fundcheck.operators.pairing import PAYMENT_COLUMNS

SCHEMA = ", ".join(f"{c} {'timestamp' if c == 'loaded_at' else 'string'}" for c in PAYMENT_COLUMNS)
LOADED = dt.datetime(2026, 1, 5, 20, 0, 0)


def payment(payee="P000000001", pid="000000000001", code="TXN001ZPYX000001A", ttype="A",
            category="RECUR", funding="F1.D1.000.01", amount="10.00", date="2026-01-05",
            source_file="f1.tsv", loaded_at=LOADED):
    return (payee, pid, code, ttype, category, funding, amount, date, source_file, loaded_at)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
