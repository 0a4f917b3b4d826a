"""Loan table definitions: one row per application, labelled 1 if the applicant defaulted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.operators.splits import union_splits
from tabloom.sources.deliveries import Delivery
from tabloom.sources.tables import Table, read_tables

ID = "profile_id"
LABEL = "risk_flag"
CLASSES = (0, 1)

# (column name, data type, CSV header), in schema order.
_COLUMN_SPECS = (
    (ID, "string", "ProfileID"),
    ("applicant_years", "bigint", "ApplicantYears"),
    ("annual_earnings", "bigint", "AnnualEarnings"),
    ("requested_sum", "bigint", "RequestedSum"),
    ("trust_metric", "bigint", "TrustMetric"),
    ("work_duration", "bigint", "WorkDuration"),
    ("active_accounts", "bigint", "ActiveAccounts"),
    ("offer_rate", "double", "OfferRate"),
    ("repay_period", "bigint", "RepayPeriod"),
    ("debt_factor", "double", "DebtFactor"),
    ("qualification_level", "string", "QualificationLevel"),
    ("work_category", "string", "WorkCategory"),
    ("relationship_status", "string", "RelationshipStatus"),
    ("owns_property", "string", "OwnsProperty"),
    ("family_obligation", "string", "FamilyObligation"),
    ("fund_use_case", "string", "FundUseCase"),
    ("joint_applicant", "string", "JointApplicant"),
    (LABEL, "int", "RiskFlag"),
)

TRAIN_TABLE = Table(
    "loan_train",
    types={name: data_type for name, data_type, _ in _COLUMN_SPECS},
    titles={name: header for name, _, header in _COLUMN_SPECS},
)
TEST_TABLE = TRAIN_TABLE.without(LABEL, name="loan_test")
SCORE_LOG = Table(
    "loan_scores",
    {
        "score_id": "bigint",
        "model_name": "string",
        ID: "string",
        "logit": "double",
        "scored_at": "timestamp",
    },
)
DELIVERY = Delivery("loan_csv", TRAIN_TABLE, ID, LABEL, CLASSES, label_required=True)
PREDICTION_HEADER = {ID: "ProfileID", "predicted": "RiskFlag"}

MEASURE_COLS = [
    name for name, data_type, _ in _COLUMN_SPECS if data_type in ("bigint", "double")
]
CATEGORICAL_COLS = [
    name for name, data_type, _ in _COLUMN_SPECS if data_type == "string" and name != ID
]
YES_NO_COLS = ["owns_property", "family_obligation", "joint_applicant"]
NOMINAL_COLS = [name for name in CATEGORICAL_COLS if name not in YES_NO_COLS]


def read_applications(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and union the training and test applications, adding a ``split`` column."""
    return union_splits(*read_tables(spark, input_dir, TRAIN_TABLE, TEST_TABLE))
