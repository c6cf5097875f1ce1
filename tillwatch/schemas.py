"""Explicit schemas for the input tables and the three data layers. No job uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` in order, followed by ``columns``."""
    extra_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType(
        [field for base_schema in base_schemas for field in base_schema] + extra_fields
    )


def select_fields(source_schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([source_schema[name] for name in names])


def _build_transaction_schema(time_type: DataType) -> StructType:
    return schema(
        transaction_id=STRING,
        account_number=LONG,
        txn_time=time_type,
        txn_type=STRING,
        opening_balance=DOUBLE,
        amount=DOUBLE,
        closing_balance=DOUBLE,
        status=STRING,
        transaction_mode=STRING,
        category=STRING,
        channel=STRING,
        merchant_name=STRING,
        txn_location=STRING,
        country=STRING,
        currency=STRING,
    )


RAW = _build_transaction_schema(STRING)
TRANSACTION = _build_transaction_schema(TIMESTAMP_NTZ)
LABELS = schema(
    is_fraud=BOOLEAN, fraud_type=STRING, need_monitor=BOOLEAN, monitor_type=STRING
)

RAW_FEED = schema(RAW, landed_at=TIMESTAMP_NTZ)
SILVER = schema(TRANSACTION, txn_date=DATE, time_of_day=STRING, year_month=STRING)
GOLD = schema(SILVER, LABELS)

POSTED = schema(TRANSACTION, landed_at=TIMESTAMP_NTZ)
AMENDMENT = schema(schema(amendment_id=LONG, is_void=BOOLEAN), POSTED)
CSV_LINE = schema(file_path=STRING, line_no=LONG, line_text=STRING)
REVIEW = schema(transaction_id=STRING, opened_on=DATE, confirmed_fraud=BOOLEAN)
TRANSFER = schema(
    transfer_id=LONG,
    account_number=LONG,
    payee_account=LONG,
    txn_time=TIMESTAMP_NTZ,
    amount=DOUBLE,
    status=STRING,
)
ACCOUNT = schema(
    account_number=LONG, current_balance=DOUBLE, usage_weight=DOUBLE, home_city=STRING
)
ACCOUNT_INTAKE = schema(schema(intake_id=LONG), ACCOUNT)
COUNTRY_CURRENCY = schema(country=STRING, currency=STRING)
CITY = schema(city=STRING)
MERCHANT_RULE = schema(
    rule_id=LONG,
    merchant_pool=STRING,
    merchant_name=STRING,
    min_amount=DOUBLE,
    max_amount=DOUBLE,
    category=STRING,
    channel=STRING,
    transaction_mode=STRING,
)


def get_columns_of_type(source_schema: StructType, data_type: DataType) -> list[str]:
    """Return the names of the columns of type ``data_type``, in schema order."""
    return [field.name for field in source_schema if field.dataType == data_type]
