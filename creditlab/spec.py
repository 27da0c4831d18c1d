"""Column roles of a labelled table, and the loan-application instance of them."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """Names the roles that the operators need; operators read nothing else."""

    key: str
    target: str
    positive: str
    negative: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    mode_filled: tuple[str, ...]
    dropped: tuple[str, ...]
    required: tuple[str, ...]
    # Newest record of a key last; without one, a table holds one row per key.
    version_order: tuple[str, ...] = ()
    # Numeric slots of the feature vector, if they are not just the numeric columns.
    slots: tuple[str, ...] = ()
    split_seed: int = 42
    train_share: float = 0.8

    @property
    def numeric_slots(self) -> tuple[str, ...]:
        return self.slots or self.numeric


# Canonical spellings of the loan categoricals and of the decision.
CANONICAL_VALUES = {
    "gender": ("Male", "Female"),
    "married": ("Yes", "No"),
    "dependents": ("0", "1", "2", "3+"),
    "education": ("Graduate", "Not Graduate"),
    "self_employed": ("Yes", "No"),
    "property_area": ("Urban", "Semiurban", "Rural"),
    "status": ("Y", "N"),
}

# The five numeric slots of the feature vector, in order; the one-hot blocks follow.
NUMERIC_SLOTS = ("loan_amount", "loan_term", "credit_history", "combined_income", "income_loan_ratio")

LOAN_SPEC = TableSpec(
    key="application_id",
    target="status",
    positive="Y",
    negative="N",
    # Numeric columns that are mean-filled; incomes feed the derived columns.
    numeric=("loan_amount", "loan_term", "credit_history", "applicant_income", "coapplicant_income"),
    categorical=("gender", "married", "dependents", "education", "self_employed", "property_area"),
    mode_filled=("gender", "married", "dependents", "self_employed"),
    # An exported row index and the application reference never reach the models.
    dropped=("_c0", "loan_ref"),
    required=(
        "application_id", "gender", "married", "dependents", "education", "self_employed",
        "applicant_income", "coapplicant_income", "loan_amount", "loan_term", "credit_history",
        "property_area", "status",
    ),
    version_order=("ingested_at", "record_id"),
    slots=NUMERIC_SLOTS,
)
