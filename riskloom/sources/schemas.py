"""Column names and declared schemas of the standard tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
CARD_MEASURES = (*COMPONENTS, "amount")
CARD_COLUMNS = ("time_s", *CARD_MEASURES)
FRAUD_LABEL = "fraud_label"
DEFAULT_LABEL = "is_default"

# Maps card columns to their field names in exports and scoring requests.
CARD_FIELD_NAMES = {
    "time_s": "Time",
    **{name: name.upper() for name in COMPONENTS},
    "amount": "Amount",
}

LOAN_COLUMNS = (
    "loan_id",
    "account_id",
    "loan_date",
    "amount",
    "duration",
    "payments",
    "status",
)
# A: repaid, B: ended unpaid, C: active, D: active and in arrears. Only D counts as a default.
LOAN_STATUSES = ("A", "B", "C", "D")
DEFAULT_STATUS = "D"

LEDGER_SCHEMA = (
    "trans_id bigint, account_id bigint, trans_date date, trans_type string, operation string, "
    "amount double, balance double, k_symbol string, bank string, other_account string"
)
REQUEST_SCHEMA = "request_id bigint, received_at timestamp, endpoint string, model_name string, threshold double, payload string"
MODEL_SCORE_SCHEMA = "case_id bigint, model_name string, true_label int, score double, prediction int, amount double"


def get_missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that are missing from ``df``."""
    existing_columns = set(df.columns)
    return [name for name in columns if name not in existing_columns]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``columns``."""
    if missing_columns := get_missing_columns(df, columns):
        raise ValueError(f"missing input columns: {', '.join(missing_columns)}")
