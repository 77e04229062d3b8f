"""CSV readers.

Missing values arrive as empty fields or the tokens ``NA`` and ``NaN``; all of them become SQL
NULL, never text or a floating-point NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text tokens read as a missing value.
MISSING_TOKENS = ["NA", "NaN"]


def _missing_to_null(df: DataFrame) -> DataFrame:
    fixed = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType))
        elif isinstance(field.dataType, T.StringType):
            c = F.when(~c.isin(MISSING_TOKENS), c)
        elif isinstance(field.dataType, (T.IntegerType, T.ShortType, T.ByteType)):
            c = c.cast("bigint")
        fixed.append(c.alias(field.name))
    return df.select(*fixed)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header: column names from the header, types inferred from the text.

    Whole numbers become ``bigint`` and other numbers ``double``; missing tokens become NULL.
    Inference reads the data once more, so declare a schema for very large inputs.
    """
    df = (spark.read.option("header", True).option("inferSchema", True)
          .option("nullValue", "NA").option("nanValue", "NaN").option("encoding", "UTF-8")
          .csv(path))
    return _missing_to_null(df)


def read_csv_positional(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """CSV whose first row is a header of arbitrary titles: the row is skipped and the columns
    are named and typed by position from ``schema``; nothing is inferred."""
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
            .option("mode", "FAILFAST").csv(path))
