"""Order-independent checksums for comparing tables without sorting or joining them."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from tarn.functions.columns import to_lossless_json, field_column
from tarn.functions.numbers import sum_or_zero, to_wide_decimal


class Fingerprint(NamedTuple):
    row_count: int
    checksum: str


def compute_fingerprint(df: DataFrame) -> Fingerprint:
    """Compute the row count and the sum of row hashes in a single pass.

    The sum is independent of row order and file layout, but still detects duplicate rows.
    """
    hash_inputs = [column for field in df.schema for column in _get_hash_inputs(field)]
    count, checksum = df.agg(
        F.count("*"), sum_or_zero(to_wide_decimal(xxhash64(*hash_inputs)))
    ).first()
    return Fingerprint(count, f"{int(checksum) % 2**64:016x}")


def _get_hash_inputs(field: StructField) -> tuple[Column, Column]:
    """Encode a field's nulls explicitly, since Spark's hash functions skip nulls at any depth."""
    value = field_column(field)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return value.isNull(), to_lossless_json(value)
    return value.isNull(), value
