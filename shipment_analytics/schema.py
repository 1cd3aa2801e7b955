"""The shipment record: one flat row, every field nullable.

A raw line carries 42 tab-separated fields. Four more columns are derived
while parsing: the day, month and year parts of the transaction date and an
hour bucket. The names below are the dataset's own column names, in record
order.
"""

from pyspark.sql import types as T

# Source fields in line order (positions 0-41) with their Spark types.
SOURCE_FIELDS = [
    ("noReporterDEA", "string"),
    ("reporterBusAct", "string"),
    ("reporterName", "string"),
    ("reporterAddlCoInfo", "string"),
    ("reporterAddress1", "string"),
    ("reporterAddress2", "string"),
    ("reporterCity", "string"),
    ("reporterState", "string"),
    ("reporterZip", "int"),
    ("reporterCounty", "string"),
    ("buyerDEA", "string"),
    ("buyerBusAct", "string"),
    ("buyerName", "string"),
    ("buyerAddlCoInfo", "string"),
    ("buyerAddress1", "string"),
    ("buyerAddress2", "string"),
    ("buyerCity", "string"),
    ("buyerState", "string"),
    ("buyerZip", "int"),
    ("buyerCounty", "string"),
    ("transactionCode", "string"),
    ("drugCode", "string"),
    ("NDC", "bigint"),
    ("drugName", "string"),
    ("quantity", "double"),
    ("unit", "string"),
    ("actionIndicator", "string"),
    ("orderForm", "string"),
    ("correction", "string"),
    ("strength", "string"),
    ("transactionDate", "string"),
    ("calcBaseWTInGm", "double"),
    ("dosageUnit", "double"),
    ("transactionID", "bigint"),
    ("productName", "string"),
    ("ingredientName", "string"),
    ("measure", "string"),
    ("MMEConversionFactor", "double"),
    ("combinedLabelerName", "string"),
    ("revisedCompanyName", "string"),
    ("reporterFamily", "string"),
    ("dos", "double"),
]

DATE_PART_COLUMNS = ["transactionDay", "transactionMonth", "transactionYear"]

# Full record order: the date parts and the hour follow transactionDate.
RECORD_COLUMNS = (
    [name for name, _ in SOURCE_FIELDS[:31]]
    + DATE_PART_COLUMNS
    + ["transactionHour"]
    + [name for name, _ in SOURCE_FIELDS[31:]]
)

# The search-path document has the same columns without the hour.
DOCUMENT_COLUMNS = [c for c in RECORD_COLUMNS if c != "transactionHour"]

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
}
_TYPE_OF = dict(SOURCE_FIELDS)
_TYPE_OF.update({c: "string" for c in DATE_PART_COLUMNS + ["transactionHour"]})


def type_of(column: str) -> str:
    return _TYPE_OF[column]


RECORD_SCHEMA = T.StructType(
    [T.StructField(c, _SPARK_TYPES[_TYPE_OF[c]], True) for c in RECORD_COLUMNS]
)

# Warehouse rows carry the time their landing batch was loaded.
WAREHOUSE_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields + [T.StructField("ingestedAt", T.TimestampType(), True)]
)

INGEST_PART_COLUMNS = ["ingestYear", "ingestMonth", "ingestDay", "ingestHour"]

# Landed text lines: one row per line of a landed file.
LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("chunk", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Lines of files that are delivered again with corrections: one row per line of a delivery.
DELIVERED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_line_id", T.LongType(), True),
        T.StructField("file", T.StringType(), True),
        T.StructField("delivery", T.IntegerType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Warehouse layouts: partition columns, outermost first.
TRANSACTION_DAY_KEYS = ["drugName", "transactionYear", "transactionMonth", "transactionDay"]
DRUG_KEYS = ["drugName"]
INGESTION_HOUR_KEYS = INGEST_PART_COLUMNS + ["drugName"]
INGESTION_AND_DAY_KEYS = INGEST_PART_COLUMNS + TRANSACTION_DAY_KEYS

DOUBLE_COLUMNS = [c for c, t in SOURCE_FIELDS if t == "double"]
INT_COLUMNS = [c for c, t in SOURCE_FIELDS if t == "int"]
LONG_COLUMNS = [c for c, t in SOURCE_FIELDS if t == "bigint"]
