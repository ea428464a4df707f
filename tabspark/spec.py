"""Column roles and declared schemas of the subscriber-churn tables.

Operators are column-agnostic and receive names as arguments; ``TableSpec`` bundles the
roles of one table so that composite jobs can be pointed at another layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 20 subscriber attributes in file order, with their Spark types.
SUBSCRIBER_ATTRIBUTES: list[tuple[str, T.DataType]] = [
    ("gender", T.StringType()),
    ("SeniorCitizen", T.IntegerType()),
    ("Partner", T.StringType()),
    ("Dependents", T.StringType()),
    ("tenure", T.IntegerType()),
    ("PhoneService", T.StringType()),
    ("MultipleLines", T.StringType()),
    ("InternetService", T.StringType()),
    ("OnlineSecurity", T.StringType()),
    ("OnlineBackup", T.StringType()),
    ("DeviceProtection", T.StringType()),
    ("TechSupport", T.StringType()),
    ("StreamingTV", T.StringType()),
    ("StreamingMovies", T.StringType()),
    ("Contract", T.StringType()),
    ("PaperlessBilling", T.StringType()),
    ("PaymentMethod", T.StringType()),
    ("MonthlyCharges", T.DoubleType()),
    ("TotalCharges", T.StringType()),
    ("Churn", T.StringType()),
]

ATTRIBUTE_NAMES = [name for name, _ in SUBSCRIBER_ATTRIBUTES]


def _fields(pairs):
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


SUBSCRIBER_SCHEMA = T.StructType(
    [T.StructField("customerID", T.StringType(), False), *_fields(SUBSCRIBER_ATTRIBUTES)]
)

ACCOUNT_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType(), False),
        T.StructField("customerID", T.StringType(), False),
        T.StructField("change_type", T.StringType(), False),
        T.StructField("changed_at", T.TimestampType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("delivered_at", T.TimestampType(), False),
        *_fields(SUBSCRIBER_ATTRIBUTES),
    ]
)

SCORING_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("customerID", T.StringType(), False),
        *_fields(SUBSCRIBER_ATTRIBUTES[:-1]),
    ]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType(), False),
        T.StructField("run_name", T.StringType(), False),
        T.StructField("split", T.StringType(), False),
        T.StructField("customerID", T.StringType(), False),
        T.StructField("label", T.IntegerType(), True),
        T.StructField("logit", T.DoubleType(), True),
        T.StructField("scored_at", T.TimestampType(), False),
    ]
)

SCORING_OUTCOMES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("observed_at", T.TimestampType(), False),
        T.StructField("Churn", T.StringType(), True),
    ]
)

CONSISTENCY_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType(), False),
        T.StructField("rule_name", T.StringType(), False),
        T.StructField("if_column", T.StringType(), False),
        T.StructField("if_value", T.StringType(), False),
        T.StructField("then_column", T.StringType(), False),
        T.StructField("then_value", T.StringType(), False),
        T.StructField("active", T.BooleanType(), False),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "subscriber_records": SUBSCRIBER_SCHEMA,
    "account_updates": ACCOUNT_UPDATE_SCHEMA,
    "scoring_batch": SCORING_BATCH_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "scoring_outcomes": SCORING_OUTCOMES_SCHEMA,
    "consistency_rules": CONSISTENCY_RULES_SCHEMA,
}

# Shared 0/1 mapping of the two-valued text columns (one table for all of them).
BINARY_MAP = {"Yes": 1, "No": 0, "Male": 1, "Female": 0}

# Customer id of records that belong to nobody in particular.
PLACEHOLDER_ID = "CU-UNASSIGNED"

# Outcome mapping of the churn column.
TARGET_MAP = {"Yes": 1, "No": 0}


@dataclass(frozen=True)
class Rule:
    """If ``if_column`` equals ``if_value`` then ``then_column`` must equal ``then_value``."""

    name: str
    if_column: str
    if_value: str
    then_column: str
    then_value: str


@dataclass(frozen=True)
class TableSpec:
    """Roles of the columns of one table with a yes/no outcome."""

    key: str
    target: str
    positive: str
    numeric: tuple[str, ...]
    binary: tuple[str, ...]
    categorical: tuple[str, ...]
    raw_number_text: str
    number_column: str
    blank_flag_column: str
    tenure: str
    profile_features: tuple[str, ...]
    phone_rule: Rule
    internet_when: tuple[str, str]
    internet_columns: tuple[str, ...]
    internet_expected: str
    outlier_columns: tuple[str, ...]
    charges: str
    group_for_rate: str
    pre_encoded_binary: tuple[str, ...] = field(default=())
    key_label: str = "key"
    number_label: str = "number"

    @property
    def mapped_binary(self) -> tuple[str, ...]:
        """Binary columns that need the text mapping (not already 0/1)."""
        return tuple(c for c in self.binary if c not in self.pre_encoded_binary)


SUBSCRIBERS = TableSpec(
    key="customerID",
    target="Churn",
    positive="Yes",
    numeric=("tenure", "MonthlyCharges", "TotalCharges"),
    binary=("gender", "SeniorCitizen", "Partner", "Dependents", "PhoneService", "PaperlessBilling"),
    categorical=(
        "MultipleLines",
        "InternetService",
        "OnlineSecurity",
        "OnlineBackup",
        "DeviceProtection",
        "TechSupport",
        "StreamingTV",
        "StreamingMovies",
        "Contract",
        "PaymentMethod",
    ),
    raw_number_text="TotalCharges",
    number_column="TotalCharges_num",
    blank_flag_column="TotalCharges_missing_raw",
    tenure="tenure",
    profile_features=("Contract", "PaymentMethod", "InternetService", "SeniorCitizen", "PaperlessBilling"),
    phone_rule=Rule("phone_logic", "PhoneService", "No", "MultipleLines", "No phone service"),
    internet_when=("InternetService", "No"),
    internet_columns=(
        "OnlineSecurity",
        "OnlineBackup",
        "DeviceProtection",
        "TechSupport",
        "StreamingTV",
        "StreamingMovies",
    ),
    internet_expected="No internet service",
    outlier_columns=("tenure", "MonthlyCharges", "TotalCharges_num"),
    charges="MonthlyCharges",
    group_for_rate="Contract",
    pre_encoded_binary=("SeniorCitizen",),
    key_label="customer_id",
    number_label="total_charges",
)
