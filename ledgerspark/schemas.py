"""Declared schemas of every table the jobs read or write.

Readers always pass these to ``spark.read.schema(...)`` so that types never depend on what
a file happens to contain.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_AMOUNT = DecimalType(30, 0)
USD_AMOUNT = DecimalType(20, 6)
USD_SUM = DecimalType(30, 6)

RAW_LOGS = StructType(
    [
        StructField("block_number", LongType()),
        StructField("log_index", IntegerType()),
        StructField("address", StringType()),
        StructField("transaction_hash", StringType()),
        StructField("topics", ArrayType(StringType())),
        StructField("data", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)

RAW_LOGS_BYTES = StructType(
    [
        StructField("block_number", LongType()),
        StructField("log_index", IntegerType()),
        StructField("address", StringType()),
        StructField("transaction_hash", BinaryType()),
        StructField("topics", ArrayType(BinaryType())),
        StructField("data", BinaryType()),
        StructField("landed_at", TimestampType()),
    ]
)

TRANSFERS = StructType(
    [
        StructField("transfer_id", LongType()),
        StructField("block_number", LongType()),
        StructField("transaction_hash", StringType()),
        StructField("sender_address", StringType()),
        StructField("receiver_address", StringType()),
        StructField("raw_amount", RAW_AMOUNT),
        StructField("adjusted_amount", USD_AMOUNT),
        StructField("amount_usd", USD_AMOUNT),
        StructField("ingested_at", TimestampType()),
        StructField("log_index", IntegerType()),
    ]
)
TRANSFER_COLUMNS = [f.name for f in TRANSFERS.fields]

FETCH_ATTEMPTS = StructType(
    [
        StructField("attempt_id", LongType()),
        StructField("run_id", LongType()),
        StructField("block_number", LongType()),
        StructField("attempted_at", TimestampType()),
        StructField("chain_tip", LongType()),
        StructField("status", StringType()),
        StructField("logs_returned", IntegerType()),
        StructField("error", StringType()),
    ]
)

WALLET_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("wallet_address", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("endpoint", StringType()),
    ]
)

HYPERPARAMS = StructType(
    [
        StructField("algorithm", StringType()),
        StructField("scaler", StringType()),
        StructField("contamination", DoubleType()),
        StructField("n_estimators", IntegerType()),
        StructField("random_state", IntegerType()),
    ]
)

MODEL_METADATA = StructType(
    [
        StructField("trained_at", StringType()),
        StructField("model_version", StringType()),
        StructField("row_count", LongType()),
        StructField("features", ArrayType(StringType())),
        StructField("hyperparams", HYPERPARAMS),
        StructField("known_limitations", ArrayType(StringType())),
    ]
)

# model_versions holds the metadata of past trainings, with model_version first.
MODEL_VERSIONS = StructType(
    [
        StructField("model_version", StringType()),
        StructField("trained_at", StringType()),
        StructField("row_count", LongType()),
        StructField("features", ArrayType(StringType())),
        StructField("hyperparams", HYPERPARAMS),
        StructField("known_limitations", ArrayType(StringType())),
    ]
)

QUARANTINE = StructType(
    [
        StructField("block_number", LongType()),
        StructField("log_index", IntegerType()),
        StructField("transaction_hash", StringType()),
        StructField("topics", ArrayType(StringType())),
        StructField("data", StringType()),
        StructField("reject_reason", StringType()),
    ]
)

BOOL = BooleanType()
