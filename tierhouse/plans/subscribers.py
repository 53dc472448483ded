"""Telecom subscriber dataset: columns, cleansing rules, star schema and change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tierhouse.functions.text import parse_yes_no
from tierhouse.operators.changes import ChangeFeed
from tierhouse.operators.cleanse import (
    CleanseSpec,
    rejection_reason,
    standardize,
    trim_columns,
)
from tierhouse.operators.quality import Between
from tierhouse.operators.star import Dimension, Grain, StarSchema
from tierhouse.plans.lakehouse import LoadSpec

KEY = "customerid"
LABEL_COLUMN = "churn"
CHARGE_COLUMNS = ("monthlycharges", "totalcharges")
MEASURE_COLUMNS = ("tenure", *CHARGE_COLUMNS)
ADD_ON_COLUMNS = (
    "onlinesecurity",
    "onlinebackup",
    "deviceprotection",
    "techsupport",
    "streamingtv",
    "streamingmovies",
)

# Source extract columns, in file order.
COLUMNS = (
    KEY,
    "gender",
    "seniorcitizen",
    "partner",
    "dependents",
    "tenure",
    "phoneservice",
    "multiplelines",
    "internetservice",
    *ADD_ON_COLUMNS,
    "contract",
    "paperlessbilling",
    "paymentmethod",
    *CHARGE_COLUMNS,
    LABEL_COLUMN,
)
NUMERIC_TYPES = {
    "seniorcitizen": IntegerType(),
    "tenure": IntegerType(),
    "monthlycharges": DoubleType(),
    "totalcharges": DoubleType(),
}
CATEGORICAL_COLUMNS = tuple(
    name for name in COLUMNS if name not in (KEY, LABEL_COLUMN, *NUMERIC_TYPES)
)
PLAN_COLUMNS = ("contract", "internetservice", "paymentmethod")
SERVICE_COLUMNS = ("phoneservice", "multiplelines", *ADD_ON_COLUMNS)

_TYPED_FIELDS = [
    StructField(name, NUMERIC_TYPES.get(name, StringType())) for name in COLUMNS
]
RAW_SCHEMA = StructType([StructField(name, StringType()) for name in COLUMNS])
SILVER_SCHEMA = StructType([*_TYPED_FIELDS, StructField("issenior", BooleanType())])
CHANGE_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("is_delete", BooleanType()),
        *_TYPED_FIELDS,
    ]
)

TENURE_BOUND = Between("tenure", low=0)
# A negative charge may be a refund, so these bounds are audited but not enforced.
CHARGE_BOUNDS = tuple(Between(name, low=0) for name in CHARGE_COLUMNS)

CLEANSE_SPEC = CleanseSpec(
    key=(KEY,),
    trim=(KEY, *CATEGORICAL_COLUMNS),
    casts={name: data_type.simpleString() for name, data_type in NUMERIC_TYPES.items()},
    required=(KEY, *MEASURE_COLUMNS),
    checks={"negative_tenure": TENURE_BOUND},
    flags={"issenior": "seniorcitizen = 1"},
)

DIM_CUSTOMER = Dimension(
    "customer",
    KEY,
    (
        "gender",
        "seniorcitizen",
        "issenior",
        "partner",
        "dependents",
        "phoneservice",
        "multiplelines",
    ),
    grain=Grain.SOURCE,
    key_required=True,
)
DIM_CONTRACT = Dimension("contract", "contract", ("paperlessbilling",))
DIM_SERVICES = Dimension("services", "internetservice", ADD_ON_COLUMNS)
DIM_PAYMENT = Dimension("payment", "paymentmethod")
STAR = StarSchema(
    "fact_churn",
    (DIM_CUSTOMER, DIM_CONTRACT, DIM_SERVICES, DIM_PAYMENT),
    MEASURE_COLUMNS,
    unique_key=KEY,
)

SUBSCRIBERS = LoadSpec("subscribers", RAW_SCHEMA, CLEANSE_SPEC, SILVER_SCHEMA, STAR)
CHANGE_FEED = ChangeFeed(
    key=KEY, time="changed_at", change_id="change_id", deleted="is_delete"
)


def with_churned(customers: DataFrame) -> DataFrame:
    """Add a boolean ``churned`` column from the yes/no churn label. Other values become null."""
    return customers.withColumn("churned", parse_yes_no(F.col(LABEL_COLUMN)))


def build_labelled_fact(customers: DataFrame) -> DataFrame:
    """Return the fact columns plus the ``churned`` label, for churn reporting."""
    return with_churned(customers).select(*STAR.fact_columns, "churned")


def get_valid_changes(changes: DataFrame) -> DataFrame:
    """Standardize changes for the silver table and return the deletes and valid upserts."""
    standardized_df = CHANGE_FEED.placeable(standardize(changes, CLEANSE_SPEC))
    return standardized_df.filter(
        F.col(CHANGE_FEED.deleted)
        | rejection_reason(standardized_df, CLEANSE_SPEC).isNull()
    )


def extract_fact_rows(changes: DataFrame) -> DataFrame:
    """Extract fact rows from a change feed and trim their keys. Duplicates are not removed."""
    upserts_df = changes.filter(~F.col(CHANGE_FEED.deleted))
    return trim_columns(upserts_df, STAR.foreign_keys).select(
        CHANGE_FEED.change_id, *STAR.fact_columns, "received_at"
    )
