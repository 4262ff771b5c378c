"""Type inference for string columns, based on a full scan of their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, octet_length, when

from platterwatch.functions.parsing import parse_date
from platterwatch.operators.cleaning import is_header

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?[0-9]+\.[0-9]+\z"
_INT_RANGE = (-(2**31), 2**31 - 1)

_NARROWEST_TYPE = """CASE
    WHEN n_other > 0 OR n_integer + n_decimal + n_date = 0 THEN 'string'
    WHEN n_date > 0 THEN if(n_integer + n_decimal = 0, 'date', 'string')
    WHEN n_decimal > 0 THEN 'double'
    WHEN n_bigint > 0 THEN 'bigint'
    ELSE 'int' END"""


def _classify_value(value: Column) -> Column:
    number = value.try_cast("bigint")
    integer_type = (
        when((octet_length(value) <= 9) | number.between(*_INT_RANGE), "int")
        .when(number.isNotNull(), "bigint")
        .otherwise("decimal")
    )
    return (
        when(value.isNull() | (value == ""), "null")
        # Two fast paths cover most values. Signs and digits sort before ":", letters after it.
        .when(value == "0", "int")
        .when(value >= ":", "other")
        .when(value.rlike(_INTEGER), integer_type)
        .when(value.rlike(_DECIMAL), "decimal")
        .when(parse_date(value).isNotNull(), "date")
        .otherwise("other")
    )


def infer_column_types(raw: DataFrame) -> DataFrame:
    """Count each column's values by type and infer the narrowest type that fits them all.

    Header rows are skipped. The counts show how many values prevent a narrower type.
    """
    column_names = lit(raw.columns)
    values = raw.filter(~is_header()).selectExpr(
        "posexplode(array(*)) AS (position, value)"
    )
    kind_counts = values.groupBy(
        "position", _classify_value(col("value")).alias("kind")
    ).count()
    # Ensure one output row per column, even if the input is empty.
    all_positions = raw.sparkSession.range(len(raw.columns), numPartitions=1).toDF(
        "position"
    )

    def sum_counts(*kinds: str) -> Column:
        return F.sum(when(col("kind").isin(*kinds), col("count")).otherwise(0))

    return (
        kind_counts.unionByName(all_positions, allowMissingColumns=True)
        .groupBy(get(column_names, col("position").cast("int")).alias("column_name"))
        .agg(
            sum_counts("null").alias("n_null"),
            sum_counts("int", "bigint").alias("n_integer"),
            sum_counts("decimal").alias("n_decimal"),
            sum_counts("date").alias("n_date"),
            sum_counts("other").alias("n_other"),
            sum_counts("bigint").alias("n_bigint"),
        )
        .withColumn("inferred_type", expr(_NARROWEST_TYPE))
        .drop("n_bigint")
    )
