"""CSV run logs of scoring throughput.

Appends never rewrite earlier records: each append adds new part files, each
with its own header line.  Reads use an explicit schema (no inference), and
the write and read options are chosen so that a record reads back exactly:
leading and trailing spaces of labels are kept, a null time stays null,
doubles keep every digit and timestamps keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "emptyValue": '""',
}

RUN_RECORD = T.StructType(
    [
        T.StructField("workers", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("time_s", T.DoubleType()),
        T.StructField("throughput_rows_s", T.LongType()),
    ]
)


def append_csv(df: DataFrame, path: str) -> None:
    df.write.mode("append").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    opts = dict(CSV_OPTIONS, emptyValue="", mode="FAILFAST")
    return spark.read.schema(schema).options(**opts).csv(path)
