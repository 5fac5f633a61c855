"""Vector arithmetic using built-in array functions instead of UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_size,
    col,
    forall,
    get,
    lit,
    transform,
    when,
    zip_with,
)

from tarn.functions.columns import holds
from tarn.functions.numbers import is_finite


def vector_features(embeddings_df: DataFrame, head_size: int = 8) -> DataFrame:
    """Compute summary features per vector; only ``dims`` is set for empty or non-finite vectors."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    dims = array_size("embedding")
    is_valid = (dims > 0) & forall("embedding", lambda x: holds(is_finite(x)))
    vector = col("vector")
    abs_diffs = zip_with(vector, F.slice(vector, 2, dims), lambda a, b: F.abs(b - a))
    return embeddings_df.withColumn(
        "vector", when(is_valid, col("embedding").cast("array<double>"))
    ).select(
        "vec_id",
        dims.alias("dims"),
        get(vector, 0).alias("first_value"),
        array_size(F.filter(vector, lambda x: x > 0)).alias("positives"),
        array_sum(transform(vector, lambda x: F.abs(x))).alias("l1_norm"),
        array_sum(transform(F.slice(vector, 1, head_size), lambda x: x * x)).alias(
            "head_energy"
        ),
        array_max(abs_diffs).alias("max_step"),
    )
