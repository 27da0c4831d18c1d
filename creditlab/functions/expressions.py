"""Scalar column expressions shared by the operators.

All of them are compositions of built-in functions, so Catalyst can fold, push and
code-generate them; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% normal quantile used by the approval-rate intervals.
Z_95 = 1.959964

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def combined_income(applicant: str | Column = "applicant_income",
                    coapplicant: str | Column = "coapplicant_income") -> Column:
    """Applicant plus co-applicant income as a double, so large ints never overflow.

    Null when either side is null; NaN propagates as IEEE arithmetic says.
    """
    return _col(applicant).cast("double") + _col(coapplicant).cast("double")


def income_loan_ratio(income: str | Column, amount: str | Column = "loan_amount") -> Column:
    """Income over loan amount when the amount is positive, else exactly 0.

    A null or non-positive amount gives 0 whatever the income; a null income over a
    positive amount stays null. Units are not rescaled (amounts are in thousands).
    """
    amount_c = _col(amount)
    return F.when(amount_c > 0, _col(income) / amount_c.cast("double")).otherwise(F.lit(0.0))


def approved_flag(status: str | Column = "status", positive: str = "Y") -> Column:
    """1 when the decision is exactly the positive value, else 0 (null included)."""
    return _col(status).eqNullSafe(F.lit(positive)).cast("int")


def strict_label(status: str | Column = "status", positive: str = "Y", negative: str = "N") -> Column:
    """1 for the exact positive value, 0 for the exact negative value, null otherwise."""
    s = _col(status)
    return F.when(s == positive, F.lit(1)).when(s == negative, F.lit(0)).cast("int")


def split_bucket(key: str | Column, seed: int = 42, buckets: int = 10_000) -> Column:
    """Reproducible hash bucket of a key: md5('<seed>:<key>'), first 8 hex digits, mod buckets.

    It depends only on the key, so the split never changes with partitioning or row order.
    A missing key counts as empty text.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(_col(key).cast("string"), F.lit(""))))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def wilson_bounds(successes: str | Column, n: str | Column, z: float = Z_95) -> tuple[Column, Column]:
    """Lower and upper Wilson score interval of a binomial proportion (closed form, one pass)."""
    n_c = _col(n).cast("double")
    p = _col(successes).cast("double") / n_c
    z2 = z * z
    centre = p + F.lit(z2) / (F.lit(2.0) * n_c)
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n_c + F.lit(z2) / (F.lit(4.0) * n_c * n_c))
    denom = F.lit(1.0) + F.lit(z2) / n_c
    return (centre - half) / denom, (centre + half) / denom


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def is_usable_number(c: str | Column) -> Column:
    """True when a numeric value is neither null nor NaN."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col.cast("double"))


def is_blank(c: str | Column) -> Column:
    """True for an empty string or one made only of white space (null is not blank)."""
    return _col(c).rlike(r"^\s*$")


def class_one_score(probability: str | Column = "probability",
                    raw_prediction: str | Column = "raw_prediction") -> Column:
    """Class-1 element of the probability array, or of the raw scores when there is none."""
    prob = _col(probability)
    return F.when(prob.isNotNull(), F.get(prob, 1)).otherwise(F.get(_col(raw_prediction), 1))
