"""Table layouts: column names, stored order and typed forms.

The five banking tables arrive as text exactly as upstream jobs write them, so
their raw schema is all strings. The typed forms are what the loaders and the
generators produce. The usage log has a declared six-column schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACCOUNT_COLUMNS = ["account_id", "account_type", "offshore", "open_date", "close_date"]
CORPORATE_COLUMNS = ["cust_id", "ind_type", "own_type", "reg_curr", "reg_amt", "legal_age"]
RETAIL_COLUMNS = ["cust_id", "doc_type", "doc_country", "nation", "job", "edu", "marriage", "age"]
TRX_COLUMNS = [
    "trx_id", "cust_id", "trx_curr", "flag_cash", "flag_crdr", "trx_amt", "balance_amt",
    "account_id", "target_cust_id", "target_account_id", "trx_code", "target_type",
    "target_third_pay", "target_offshore", "trx_date", "trx_time",
]
CASE_COLUMNS = ["ins_date", "label", "rule_id", "p_flag", "trx_id", "ins_id"]
USAGE_COLUMNS = ["id", "username", "userage", "phone_type", "click", "login_time"]

# The banking dataset: table name -> stored column order.
BANKING_TABLES: dict[str, list[str]] = {
    "account": ACCOUNT_COLUMNS,
    "corporate": CORPORATE_COLUMNS,
    "retail": RETAIL_COLUMNS,
    "trx": TRX_COLUMNS,
    "str": CASE_COLUMNS,
}


def string_schema(columns: list[str]) -> T.StructType:
    """All-string schema for a raw banking table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RAW_SCHEMAS: dict[str, T.StructType] = {name: string_schema(cols) for name, cols in BANKING_TABLES.items()}

USAGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("username", T.StringType(), True),
    T.StructField("userage", T.IntegerType(), True),
    T.StructField("phone_type", T.StringType(), True),
    T.StructField("click", T.IntegerType(), True),
    T.StructField("login_time", T.StringType(), True),
])

AMOUNT = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)
