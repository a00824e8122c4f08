"""Names and constants shared by the jobs of the bank audience workload."""

from __future__ import annotations

# Table names of the raw inputs.
CUSTOMERS = "customer_profiles"
EVENTS = "activity_events"
SEED_CONFIGS = "seed_configs"
UPLOADS = "candidate_uploads"
ID_LINKS = "id_links"
RUNS = "audience_runs"
SCORES = "score_staging"

ID_COL = "ClientID"
TARGET_COL = "TermDepositSubscribed"
LABEL_COL = "label"
MODEL_ID_COL = "client_id"
SNAPSHOT_COL = "snapshot_date"

# Columns whose sum measures a customer's activity; a non-positive sum marks a cold start.
ACTIVITY_COLUMNS = (
    "TotalTransactions",
    "NumOnlineTransactions",
    "NumMobileAppLogins",
    "BranchVisitFrequency",
)

# Columns that leak the outcome or identify a person; a column is denylisted
# when its whole name equals one of these, ignoring case.
DENYLIST = (
    "ResponsePropensity",
    "response_propensity",
    "credit_decision_score",
    "CreditDecisionScore",
    "current_loan_balance",
    "CurrentLoanBalance",
    "recent_disbursement_date",
    "RecentDisbursementDate",
    "marketing_touch_outcome",
    "MarketingTouchOutcome",
    "ClientID",
    "personal_cif",
    "enterprise_cif",
    "host_cif",
    "HostCif",
    "device_id",
    "DeviceID",
    "id_number",
    "IDNumber",
)

# Text values that stand for a missing value in exported customer data.
SNAPSHOT_NULL_TOKENS = ("NA", "N/A", "NULL", "None", "nan")

# Tokens a headed CSV reader treats as missing (exact match, no trimming).
CSV_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Uploaded candidate ids that mean "no id".
JUNK_IDS = ("", "n/a", "#n/a", "null", "-")

# Default parameters of feature selection and cleaning.
IV_LIMIT = 0.02
MISSING_LIMIT = 0.95
IDENTICAL_LIMIT = 0.95
SKEW_THRESHOLD = 5.0
CAP_QUANTILE = 0.99
N_BINS = 10
WOE_EPS = 1e-10
UNKNOWN_LEVEL = "Unknown"

# Decimal places of published similarity scores and the histogram resolution.
SCORE_DECIMALS = 4
SCORE_GRID = 10_000
HISTOGRAM_BINS = 100
DEFAULT_MAX_SEEDS = 100_000
SEED_SALT = "salt2026"
