"""Reading the input tables, with schema checks.

Tables are Parquet, one dataset per name under a folder.  Readers check the
columns a job relies on and fail early when they differ, instead of failing
deep inside a plan or silently reading nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

STATE_LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType()), T.StructField("file", T.StringType())])

OBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("mtime", T.TimestampType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("req_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("client", T.StringType()),
        T.StructField("backend", T.StringType()),
    ]
)

FILE_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, what: str, exact: bool = True) -> DataFrame:
    """Fail unless ``df`` has the expected column names and types.

    With ``exact`` the column sets must be equal; otherwise extra columns are allowed.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in expected.fields}
    missing = [n for n in want if n not in have]
    wrong = [f"{n}: {have[n].simpleString()} != {t.simpleString()}" for n, t in want.items() if n in have and have[n] != t]
    extra = [n for n in have if n not in want] if exact else []
    if missing or wrong or extra:
        raise ValueError(f"{what}: schema mismatch (missing={missing}, wrong types={wrong}, unexpected={extra})")
    return df


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``folder/name.parquet``; check its schema when one is given."""
    df = spark.read.parquet(table_path(folder, name))
    if schema is not None:
        check_schema(df, schema, name, exact=False)
        df = df.select(*[f.name for f in schema.fields])
    return df
