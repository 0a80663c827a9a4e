"""Explicit schemas and readers for the raw input tables.

Every reader passes a fixed ``StructType`` so that a drifting file fails at
read time instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablearn.session import table_path

INCOME_ROWS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("workclass", T.StringType()),
    T.StructField("fnlwgt", T.LongType()),
    T.StructField("education", T.StringType()),
    T.StructField("education_num", T.IntegerType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("relationship", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("capital_gain", T.IntegerType()),
    T.StructField("capital_loss", T.IntegerType()),
    T.StructField("hours_per_week", T.IntegerType()),
    T.StructField("native_country", T.StringType()),
    T.StructField("income_over_50k", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

MODEL_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("model_tag", T.StringType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("predicted", T.IntegerType()),
    T.StructField("scored_at", T.TimestampType()),
])

BANK_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("marital", T.StringType()),
    T.StructField("education", T.StringType()),
    T.StructField("default", T.StringType()),
    T.StructField("balance", T.IntegerType()),
    T.StructField("housing", T.StringType()),
    T.StructField("loan", T.StringType()),
    T.StructField("contact", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("campaign", T.IntegerType()),
    T.StructField("pdays", T.IntegerType()),
    T.StructField("previous", T.IntegerType()),
    T.StructField("poutcome", T.StringType()),
    T.StructField("y", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

CAR_EVALS = T.StructType([
    T.StructField("eval_id", T.LongType()),
    T.StructField("buying", T.StringType()),
    T.StructField("maint", T.StringType()),
    T.StructField("doors", T.StringType()),
    T.StructField("persons", T.StringType()),
    T.StructField("lug_boot", T.StringType()),
    T.StructField("safety", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("split", T.StringType()),
])

CONCRETE_MIX = T.StructType([
    T.StructField("mix_id", T.LongType()),
    T.StructField("split", T.StringType()),
] + [T.StructField(c, T.DoubleType()) for c in (
    "cement", "slag", "fly_ash", "water", "sp", "coarse_aggr", "fine_aggr",
    "slump_cm", "flow_cm", "strength_mpa")])

CREDIT_ACCOUNTS = T.StructType(
    [T.StructField("account_id", T.LongType()), T.StructField("limit_bal", T.DoubleType())]
    + [T.StructField(c, T.IntegerType()) for c in ("sex", "education", "marriage", "age")]
    + [T.StructField(c, T.IntegerType()) for c in ("pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6")]
    + [T.StructField(f"bill_amt{i}", T.DoubleType()) for i in range(1, 7)]
    + [T.StructField(f"pay_amt{i}", T.DoubleType()) for i in range(1, 7)]
    + [T.StructField("default_payment_next_month", T.IntegerType())]
)

TRIAL_LOG = T.StructType([
    T.StructField("trial_row_id", T.LongType()),
    T.StructField("study", T.StringType()),
    T.StructField("trial_number", T.IntegerType()),
    T.StructField("params_json", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("train_score", T.DoubleType()),
    T.StructField("test_score", T.DoubleType()),
    T.StructField("state", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
])

LEVEL_ORDERS = T.StructType([
    T.StructField("level_id", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("level", T.StringType()),
])

SCHEMAS = {
    "income_rows": INCOME_ROWS,
    "model_scores": MODEL_SCORES,
    "bank_calls": BANK_CALLS,
    "car_evals": CAR_EVALS,
    "concrete_mix": CONCRETE_MIX,
    "credit_accounts": CREDIT_ACCOUNTS,
    "trial_log": TRIAL_LOG,
    "level_orders": LEVEL_ORDERS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*[f.name for f in schema.fields])


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   header: bool = True, infer: bool = False) -> DataFrame:
    """Read a CSV file.  With a schema the file is parsed strictly; without one,
    types are inferred only when asked and columns are named by position."""
    reader = spark.read.option("header", str(header).lower()).option("mode", "FAILFAST")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", str(infer).lower()).csv(path)
