"""Bin scatter plot points into an adaptive grid of bounded size.

Each axis is split at its exact quantiles, so cells are narrow where points are dense, and a single outlier
does not push all other points into one bin as it would with equal-width binning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from reelwright.functions.names import quoted_col, quote_identifier
from reelwright.operators.joins import lookup_join
from reelwright.operators.ordering import add_running_totals
from reelwright.scratch import materialize


def _band_edges(points: DataFrame, bands: int) -> DataFrame:
    """Return up to ``2 * bands`` ``edges`` per ``plot``: the ``lowest`` value of each ``band`` on each ``axis``."""
    value_counts = (
        points.selectExpr("plot", "count", "posexplode(array(x, y)) AS (axis, value)")
        .groupBy("plot", "axis", "value")
        .agg(F.sum("count").alias("points"))
    )
    return (
        add_running_totals(value_counts, ["points"], ["value"], by=["plot", "axis"])
        .groupBy(
            "plot",
            "axis",
            expr(f"int({bands} * (points_running - points) DIV points_total) AS band"),
        )
        .agg(F.min("value").alias("lowest"))
        .groupBy("plot")
        .agg(expr("collect_list(struct(axis, band, lowest)) AS edges"))
    )


def quantile_grid(
    df: DataFrame, x: str, y: str, bands: int = 32, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``x_band``, ``y_band``, ``count``, ``x_min``, ``x_max``, ``y_min`` and ``y_max`` per group and cell.

    Given n pairs, a value's band is ``floor(bands * k / n)``, where k is the number of pairs with a smaller
    value on that axis, so equal values share a band. Every pair without a null is counted in exactly one of at
    most ``bands ** 2`` cells. Duplicate pairs are aggregated before any shuffle, and no task sorts a whole axis.
    """
    pairs = df.select(
        struct(lit(0).alias("_any"), *map(quote_identifier, by)).alias("plot"),
        quoted_col(x).cast("double").alias("x"),
        quoted_col(y).cast("double").alias("y"),
    )
    points = materialize(
        pairs.dropna(subset=["x", "y"]).groupBy("plot", "x", "y").count()
    )
    band_sql = (
        "array_max(filter(edges, edge -> edge.axis = {} AND edge.lowest <= {}).band)"
    )
    return (
        lookup_join(points, _band_edges(points, bands), "plot")
        .groupBy(
            "plot",
            *(
                expr(band_sql.format(axis, name)).alias(f"{name}_band")
                for axis, name in enumerate("xy")
            ),
        )
        .agg(
            F.sum("count").alias("count"),
            *(
                expr(f"{agg_func}({name}) AS {name}_{agg_func}")
                for name in "xy"
                for agg_func in ("min", "max")
            ),
        )
        .selectExpr("plot.*", "* EXCEPT (plot)")
        .drop("_any")
    )
