"""The telecom churn preset: column names, roles and domains.

Operators take column names as parameters; these constants are the defaults
for the customer export and the scoring records.
"""

from __future__ import annotations

# Raw export columns, in export order; Notes is optional.
ID_COLUMN = "customerID"
LABEL_COLUMN = "Churn"
REQUIRED_COLUMNS = (
    "customerID",
    "gender",
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "tenure",
    "PhoneService",
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
    "MonthlyCharges",
    "TotalCharges",
    "Churn",
)
OPTIONAL_COLUMNS = ("Notes",)
RAW_INTEGER_COLUMNS = ("SeniorCitizen", "tenure")
RAW_DOUBLE_COLUMNS = ("MonthlyCharges",)

# The numeric columns of the raw table; TotalCharges arrives as text.
RAW_NUMERIC_COLUMNS = ("SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges")

# Clean (standardised) names.
CLEAN_ID = "customerid"
CLEAN_LABEL = "churn"
CLEAN_NUMERIC_COLUMNS = ("seniorcitizen", "tenure", "monthlycharges", "totalcharges")
INTEGER_FLAG_COLUMNS = ("seniorcitizen",)

# The six add-on services counted by service_count.
SERVICE_COLUMNS = (
    "onlinesecurity",
    "onlinebackup",
    "deviceprotection",
    "techsupport",
    "streamingtv",
    "streamingmovies",
)

# Contract risk: month-to-month 3, one year 2, two year 1; anything else 2.
CONTRACT_RISK = {"month-to-month": 3, "one year": 2, "two year": 1}
CONTRACT_RISK_DEFAULT = 2

# Tenure bands in months: left-closed edges and their labels.
TENURE_EDGES = (0, 12, 24, 48, 72)
TENURE_LABELS = ("0-1yr", "1-2yr", "2-4yr", "4-6yr", "6yr+")

# The 19 fields of a scoring record, in record order, and their kinds.
SCORING_FIELDS = (
    "gender",
    "seniorcitizen",
    "partner",
    "dependents",
    "tenure",
    "phoneservice",
    "multiplelines",
    "internetservice",
    "onlinesecurity",
    "onlinebackup",
    "deviceprotection",
    "techsupport",
    "streamingtv",
    "streamingmovies",
    "contract",
    "paperlessbilling",
    "paymentmethod",
    "monthlycharges",
    "totalcharges",
)
INTEGER_FIELDS = ("seniorcitizen", "tenure")
NUMBER_FIELDS = ("monthlycharges", "totalcharges")
TEXT_FIELDS = tuple(f for f in SCORING_FIELDS if f not in INTEGER_FIELDS + NUMBER_FIELDS)
# Numeric fields of the linear scoring model, in scoring order.
MODEL_NUMERIC_FIELDS = ("seniorcitizen", "tenure", "monthlycharges", "totalcharges")

# Model catalogue order: ties in ROC-AUC go to the earlier entry.
MODEL_CATALOGUE = ("logistic_regression", "random_forest", "xgboost", "gradient_boosting")

DEFAULT_THRESHOLD = 0.5
