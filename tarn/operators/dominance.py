"""Three-dimensional dominance counting without a pairwise join.

Data points and query points are ranked by ``x`` and by ``y``, and each ordering is split into
slabs of bounded size. A point dominated by a query is in the same x-slab, or else in the same
y-slab, or else in an earlier slab on both axes. The first two cases are counted within each slab.
In the third, only a point's slabs and ``z`` matter, so prefix sums over the x-slabs are enough.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lead,
    lit,
    sequence,
)
from pyspark.sql.types import StructType

from tarn.operators.ordered import add_row_numbers

SLAB_ROWS = 2**17


def count_dominated_points(rows: DataFrame, slab_rows: int = SLAB_ROWS) -> DataFrame:
    """For each ``id``, sum ``sign`` times the weight of the points that its queries dominate.

    ``rows`` has a string ``group`` and integer ``x``, ``y``, ``z``, ``weight`` and ``sign``.
    Data points have a positive weight and queries have weight 0. A query dominates a point in its
    group if the point is strictly less in all three coordinates. ``z`` must be a small non-negative
    integer. Returns ``id`` and ``below``, omitting ids with no dominated points.
    """

    def slab_index(rank_col: str) -> Column:
        return call_function("div", col(rank_col), lit(slab_rows))

    # Queries sort first on ties, so only points with strictly smaller coordinates precede them.
    ranked = add_row_numbers(rows, ["group", "x", "weight", "y", "z"], "x_rank")
    ranked = add_row_numbers(ranked, ["group", "y", "weight", "x_rank"], "y_rank")
    bucketed = ranked.withColumns(
        {"x_slab": slab_index("x_rank"), "y_slab": slab_index("y_rank")}
    )
    is_query = col("weight") == 0

    def select_part(
        df: DataFrame, part_id: int, slab_col: str, x: Column | str, y: str
    ) -> DataFrame:
        projected = df.select(
            lit(part_id), slab_col, "group", x, y, "z", "weight", "sign", "id"
        )
        return projected.toDF(
            "part", "slab", "group", "x", "y", "z", "weight", "sign", "id"
        )

    prefix_sums = _compute_slab_prefix_sums(
        bucketed.where(~is_query), bucketed.where(is_query)
    )
    cross_slab = bucketed.where(is_query).unionByName(
        prefix_sums, allowMissingColumns=True
    )
    parts = (
        select_part(bucketed, 0, "x_slab", "x_rank", "y_rank")
        .union(select_part(bucketed, 1, "y_slab", "x_slab", "y_rank"))
        .union(select_part(cross_slab, 2, "x_slab", is_query.cast("long"), "y_slab"))
    )
    schema = StructType([rows.schema["id"]]).add("below", "long")
    partial_counts = parts.groupBy("part", "slab").applyInArrow(_sweep_count, schema)
    return partial_counts.groupBy("id").agg(F.sum("below").alias("below"))


def _compute_slab_prefix_sums(points: DataFrame, queries: DataFrame) -> DataFrame:
    """For each x-slab, sum the point weights in earlier x-slabs by group, y-slab and ``z``."""
    cell_keys = ["group", "y_slab", "z"]
    window = Window.partitionBy(*cell_keys).orderBy("x_slab")
    end_slab = coalesce(lead("x_slab").over(window), "last_slab")
    return (
        points.groupBy(*cell_keys, "x_slab")
        .agg(F.sum("weight").alias("weight"))
        .join(queries.groupBy("group").agg(F.max("x_slab").alias("last_slab")), "group")
        .where(col("x_slab") < col("last_slab"))
        .withColumns({"weight": F.sum("weight").over(window), "until": end_slab})
        .withColumn("x_slab", explode(sequence(col("x_slab") + 1, "until")))
        .select(*cell_keys, "weight", "x_slab")
    )


def _sweep_count(rows: pa.Table) -> pa.Table:
    """Sweep along ``y``, counting each point-query pair at its highest differing x and z bits."""
    group = rows["group"].combine_chunks().dictionary_encode().indices.to_numpy()
    x, y, z, weight = (
        rows[name].to_numpy().astype(np.int64) for name in ("x", "y", "z", "weight")
    )
    # Groups sort ascending on x and descending on y, so no group can dominate another.
    order = np.lexsort((weight, y, -group))
    x = np.argsort(np.lexsort((weight, x, group)))[order]
    z = z[order]
    weight = weight[order]
    counts = np.zeros(len(x), np.int64)
    z_bits = int(z.max()).bit_length()
    for x_bit in range(int(x.max()).bit_length()):
        for z_bit in range(z_bits):
            bit_sum = (x >> x_bit & 1) + (z >> z_bit & 1)
            indices = np.flatnonzero(bit_sum == np.where(weight > 0, 0, 2))
            cells = (x[indices] >> x_bit + 1 << z_bits) + (z[indices] >> z_bit + 1)
            indices = indices[np.argsort(cells, kind="stable")]
            cells = np.sort(cells)
            prefix_sums = np.append(0, np.cumsum(weight[indices]))
            counts[indices] += (
                prefix_sums[:-1] - prefix_sums[np.searchsorted(cells, cells)]
            )
    is_matched_query = (weight == 0) & (counts > 0)
    queries = rows.take(order[is_matched_query])
    return pa.table(
        {
            "id": queries["id"],
            "below": queries["sign"].to_numpy() * counts[is_matched_query],
        }
    )
