"""Piecewise-constant lookup: the prediction of a fully grown one-feature
regression tree, as a table of intervals and a range join.

A regression tree grown without limits on one feature puts every distinct
feature value in its own leaf and splits halfway between neighbours, with the
boundary value going to the lower leaf. So the fitted model *is* a table:

    per group, per distinct x: the mean of the targets over rows with that x,
    lo = (previous x + x) / 2 (open for the smallest x),
    hi = (x + next x) / 2     (open for the largest x),
    answer(q) = the row with lo < q <= hi.

Building the table is a group-by over the training rows and a window over the
distinct points of a group. Answering is a join of the request table with the
point table on the group keys plus the range predicate. The point table is
broadcast after its row count is checked; past the limit, both sides are
bucketed on the value axis and joined on (group, bucket), which keeps the
range predicate local and lets AQE split hot buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvina.functions.columns import BASE_SIZE, scale_to_size

DEFAULT_MAX_BROADCAST_ROWS = 200_000
#: Points of a bucket, about, and buckets of a group, at most, past that limit.
BUCKET_POINTS = 10_000
MAX_BUCKETS = 1000


def lookup_points(df: DataFrame, group_cols: Sequence[str], x_col: str,
                  target_cols: Sequence[str]) -> DataFrame:
    """One row per group and distinct ``x_col`` value: ``x``, the mean of
    each target (``<target>_mean``, repeats counted), the neighbouring values
    ``prev_x``/``next_x`` and the interval bounds ``lo``/``hi``."""
    pts = (df.where(F.col(x_col).isNotNull())
           .groupBy(*group_cols, F.col(x_col).alias("x"))
           .agg(*[F.avg(c).alias(f"{c}_mean") for c in target_cols]))
    w = Window.partitionBy(*group_cols).orderBy("x")
    pts = (pts.withColumn("prev_x", F.lag("x").over(w))
           .withColumn("next_x", F.lead("x").over(w)))
    return (pts.withColumn("lo", (F.col("prev_x") + F.col("x")) / 2)
            .withColumn("hi", (F.col("x") + F.col("next_x")) / 2))


def _bounds(size: Column | None) -> tuple[Column, Column]:
    """Interval bounds, optionally after scaling the points to a data set
    size: the points are scaled first, then the midpoints are taken."""
    if size is None:
        return F.col("lo"), F.col("hi")
    x = scale_to_size(F.col("x"), size)
    lo = (scale_to_size(F.col("prev_x"), size) + x) / 2
    hi = (x + scale_to_size(F.col("next_x"), size)) / 2
    return lo, hi


def _range_condition(q: Column, size: Column | None) -> Column:
    lo, hi = _bounds(size)
    known = q.isNotNull() if size is None else q.isNotNull() & size.isNotNull()
    return (known & (F.col("prev_x").isNull() | (lo < q))
            & (F.col("next_x").isNull() | (q <= hi)))


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most
    ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def interval_join(requests: DataFrame, points: DataFrame, group_cols: Sequence[str],
                  q_col: str, size_col: str | None = None,
                  max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                  buckets_per_group: int | None = None) -> DataFrame:
    """Left join every request to the point whose interval holds its value.

    ``group_cols`` name the equality keys (same names on both sides);
    ``q_col`` is the request's value; ``size_col``, when given, scales the
    points to the request's data set size before the midpoints are taken.
    Requests with a null value, size or group, or a group without points,
    get nulls. Point columns other than the group keys are appended."""
    point_cols = [c for c in points.columns if c not in group_cols]
    q = F.col(q_col)
    size = F.col(size_col) if size_col else None
    if row_count_at_most(points, max_broadcast_rows):
        cond = [requests[g].eqNullSafe(F.col(f"_p_{g}")) & requests[g].isNotNull()
                for g in group_cols]
        renamed = points.select(*[F.col(g).alias(f"_p_{g}") for g in group_cols], *point_cols)
        joined = requests.join(F.broadcast(renamed), _all(cond) & _range_condition(q, size), "left")
        return joined.drop(*[f"_p_{g}" for g in group_cols])
    return _bucketed_interval_join(requests, points, group_cols, q, size,
                                   buckets_per_group)


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def bucket_bounds(points: DataFrame, group_cols: Sequence[str],
                  buckets_per_group: int | None = None) -> DataFrame:
    """Per group the values ``_bounds`` between its buckets, from approximate quantiles.
    Without ``buckets_per_group`` there are as many as put ``BUCKET_POINTS`` points of an
    average group in each."""
    if not buckets_per_group:
        n, groups = points.agg(F.count(F.lit(1)), F.countDistinct(*group_cols)).first()
        buckets_per_group = min(MAX_BUCKETS, max(1, n // (BUCKET_POINTS * max(groups, 1))))
    shares = [i / buckets_per_group for i in range(1, buckets_per_group)]
    quantiles = (F.percentile_approx("x", shares, 20 * MAX_BUCKETS) if shares
                 else F.max(F.array().cast("array<double>")))
    return points.groupBy(*group_cols).agg(F.array_distinct(quantiles).alias("_bounds"))


def _bucketed_interval_join(requests: DataFrame, points: DataFrame, group_cols: Sequence[str],
                            q: Column, size: Column | None,
                            buckets_per_group: int | None) -> DataFrame:
    """Range join for point tables too large to broadcast.

    The value axis of each group is cut into buckets that hold about as many points
    each, so that outliers don't crowd the rest into one. Each point is copied to the
    buckets its interval touches plus one bucket of margin on each side; each request
    falls in one bucket (values are unscaled for bucketing only). The exact
    range predicate then picks the single matching point, so bucketing never
    changes the answer, only which rows meet."""
    bounds = bucket_bounds(points, group_cols, buckets_per_group)

    def bucket_of(v: Column) -> Column:
        return F.size(F.filter("_bounds", lambda bound: bound < v))

    pts = points.join(bounds, list(group_cols))
    lo = (F.col("prev_x") + F.col("x")) / 2
    hi = (F.col("x") + F.col("next_x")) / 2
    last_bucket = F.size("_bounds")
    first = F.when(F.col("prev_x").isNull(), F.lit(0)).otherwise(
        F.greatest(bucket_of(lo) - 1, F.lit(0)))
    last = F.when(F.col("next_x").isNull(), last_bucket).otherwise(
        F.least(bucket_of(hi) + 1, last_bucket))
    point_cols = [c for c in points.columns if c not in group_cols]
    exploded = pts.select(*[F.col(g).alias(f"_p_{g}") for g in group_cols], *point_cols,
                          F.explode(F.sequence(first, last))
                          .alias("_bucket"))
    unscaled = q if size is None else q * F.lit(BASE_SIZE) / size
    req = (requests.join(bounds, list(group_cols), "left")
           .withColumn("_bucket", bucket_of(unscaled)))
    cond = _all([req[g] == F.col(f"_p_{g}") for g in group_cols]) \
        & (req["_bucket"] == exploded["_bucket"]) & _range_condition(q, size)
    joined = req.join(exploded, cond, "left")
    return joined.drop(*[f"_p_{g}" for g in group_cols], "_bucket", "_bounds")
