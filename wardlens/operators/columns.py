"""Prevent repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression exactly once per row.

    Spark inlines a regular column's expression into every downstream filter and lambda that
    references it. That repeats the work and can make the generated code too large for the JVM to
    compile. Spark does not inline through a generator, even one that yields a single row.
    """
    return df.withColumn(name, explode(array(expr)))
