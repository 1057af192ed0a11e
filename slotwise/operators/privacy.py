"""Codes in place of customer names, so that analysts can follow customers without knowing them."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators.reports import customer_key


def customer_code(secret: str, company_id: Column, customer: Column) -> Column:
    """A code for a company's customer (HMAC-SHA-256 in hex); NULL for a name that is NULL or blank.

    Nobody can compute or check a code without the secret. It stays inside the function, as a literal
    would show up in query plans and event logs.
    """

    @F.pandas_udf("string")
    def code(names: pd.Series) -> pd.Series:
        numbers, distinct = pd.factorize(names)
        codes = [hmac.new(secret.encode(), name.encode(), hashlib.sha256).hexdigest() for name in distinct]
        return pd.Series([codes[i] if i >= 0 else None for i in numbers], dtype=object)

    company = F.coalesce(company_id.cast("string"), F.lit(""))
    return code(F.concat(company, F.lit(":"), customer_key(customer)))


def pseudonymize(rows: DataFrame, secret: str) -> DataFrame:
    """The rows with ``customer_code`` in the place of ``customer``; all other columns stay as they are."""
    code = customer_code(secret, F.col("company_id"), F.col("customer")).alias("customer_code")
    return rows.select(*(code if c == "customer" else F.col(c) for c in rows.columns))


def bookings_per_code(bookings: DataFrame) -> DataFrame:
    """Each pseudonymized booking with the number of bookings under its code, NULL without a code."""
    counts = bookings.where("customer_code IS NOT NULL").groupBy("customer_code").agg(F.count("*").alias("customer_bookings"))
    return bookings.join(counts, "customer_code", "left").select(F.col("id").alias("booking_id"), "company_id", "customer_code", "customer_bookings")
