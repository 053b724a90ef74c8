"""CSV extracts for the dashboards: header line, nulls as empty fields, plain digits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


# Spaces around names stay, and a quote inside a field is doubled.
_TEXT_AS_IT_IS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def _plain_digits(x):
    """Text of a double without exponent: '52862000000', '0.5014'."""
    fixed = x.try_cast("decimal(38,8)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")
    return F.when(x.isNotNull(), F.coalesce(trimmed, x.cast("string")))


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write df's rows in their order to the unused folder `path`, as CSV with a header.

    Doubles are written in plain digits (Spark would write 5.2862E10); nulls
    are empty fields. The sorted plan is written by range partitions, so
    part files concatenate in order and no single task writes the extract.
    """
    cols = [
        _plain_digits(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    df.select(*cols).write.options(header=True, **_TEXT_AS_IT_IS).csv(path)


def read_csv_extract(spark, path: str, schema: StructType) -> DataFrame:
    """Read an extract back with its declared schema."""
    options = {"header": True, "enforceSchema": False, "multiLine": True, **_TEXT_AS_IT_IS}
    return spark.read.schema(schema).options(**options).csv(path)
