"""Column expressions: built-in Spark SQL functions only, so they stay inside codegen."""

from creditlab.functions.expressions import (
    approved_flag,
    class_one_score,
    combined_income,
    income_loan_ratio,
    is_blank,
    is_usable_number,
    split_bucket,
    strict_label,
    utc_date,
    utc_month,
    wilson_bounds,
)

__all__ = [
    "approved_flag",
    "class_one_score",
    "combined_income",
    "income_loan_ratio",
    "is_blank",
    "is_usable_number",
    "split_bucket",
    "strict_label",
    "utc_date",
    "utc_month",
    "wilson_bounds",
]
