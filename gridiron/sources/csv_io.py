"""CSV exports and their read-back.

Exports are folders of CSV part files with one header line each, written in
overwrite mode so a rerun leaves exactly one copy. Reading back binds
columns by header name, not by position: every column is read as text and
then cast to the declared type, and a column missing from the files comes
back null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a CSV folder with a header, replacing earlier output.

    Empty strings are quoted so they read back as empty strings, while
    nulls are written as empty fields and read back as nulls. Blanks around
    values are kept.
    """
    writer = (df.write.mode("overwrite").option("header", "true")
              .option("emptyValue", '""').option("nullValue", "")
              # Codes may carry meaningful leading or trailing blanks.
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if partition_by:
        # Whole-table replacement, whatever the session's partition overwrite mode.
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema bound by header name."""
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("emptyValue", "").option("nullValue", "")
           .option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false").csv(path))
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)
