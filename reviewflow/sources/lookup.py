"""The hand-kept state lookup: state name and code, region and division."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("state_name", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("division_name", T.StringType()),
    ]
)


def load_state_lookup(df: DataFrame) -> DataFrame:
    """The lookup with its fixed four text columns, values verbatim."""
    return df.select(*[F.col(f.name).cast("string").alias(f.name) for f in LOOKUP_SCHEMA.fields])


def read_state_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup from a CSV file with a header, without trimming or type inference."""
    return (
        spark.read.schema(LOOKUP_SCHEMA)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def repeated_state_codes(lookup: DataFrame) -> DataFrame:
    """State codes found on more than one lookup row, with their names."""
    return (
        lookup.groupBy("state_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("state_name")).alias("state_names"))
        .where("rows > 1")
    )
