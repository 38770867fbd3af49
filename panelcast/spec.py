"""Column names of the cash-machine panel, shared by every module."""

from __future__ import annotations

ENTITY = "atm_id"
DAY = "dt"
ORDER = "row_seq"
REGION = "region"
FLAG = "dup_flag"
REPORTED = "reported_dt"

# Raw feed column -> clean measure name, in the order the clean panel lists them.
MEASURE_SOURCES = {
    "withdrawn_kwd": "total_withdrawn_amount_kwd",
    "withdraw_count": "total_withdraw_txn_count",
    "deposited_kwd": "total_deposited_amount_kwd",
    "deposit_count": "total_deposit_txn_count",
}
MEASURES = list(MEASURE_SOURCES)

# The two measures the forecasting models use, and the suffix of each in parameter tables.
AMOUNT = "withdrawn_kwd"
COUNT = "withdraw_count"
MODEL_MEASURES = {AMOUNT: "kwd", COUNT: "cnt"}

PANEL_COLUMNS = [DAY, ENTITY, REGION, *MEASURES]

# Forecast output layout.
PRED_AMOUNT = "predicted_withdrawn_kwd"
PRED_COUNT = "predicted_withdraw_count"
PREDICTION_COLUMNS = [DAY, ENTITY, PRED_AMOUNT, PRED_COUNT]

# Friday and Saturday, Monday = 0.
DEFAULT_WEEKEND = (4, 5)

# Upper-tail quantile used to cap outliers per machine.
CAP_QUANTILE = 0.995
