"""A fully grown regression tree as a table of boxes that rows are joined to.

A tree cuts the space of its features into boxes, one per leaf. As a table of
bounds it answers any number of rows in one join, inside the JVM, and can be read
by people. It is as large as the measured configurations, not as the rows asked."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _best_split(points: list[tuple[tuple, Fraction]]) -> tuple[int, float] | None:
    """Feature and bound that leave the least squared error, None if all features agree.
    Ties go to the first feature, then the lowest bound. Sums are exact."""
    best = None
    for feature in range(len(points[0][0])):
        ordered = sorted(points, key=lambda p: p[0][feature])
        left, total = Fraction(0), sum(target for _, target in points)
        for i in range(1, len(ordered)):
            left += ordered[i - 1][1]
            low, high = ordered[i - 1][0][feature], ordered[i][0][feature]
            if low < high:
                # the larger this is, the smaller is the error
                gain = left ** 2 / i + (total - left) ** 2 / (len(ordered) - i)
                if best is None or gain > best[0]:
                    best = gain, feature, (low + high) / 2
    return best and best[1:]


def grow(points: list[tuple[tuple, Fraction]], low: tuple, high: tuple) -> list[tuple]:
    """Leaves of the tree over ``points`` between the bounds: values of the features, lower
    and upper bounds, mean target. Open bounds are None; a value on a bound is below it."""
    leaves, open_ = [], [(points, low, high)]
    while open_:
        points, low, high = open_.pop()
        split = _best_split(points)
        if split is None:
            leaves.append((points[0][0], low, high, float(sum(t for _, t in points) / len(points))))
            continue
        feature, bound = split
        at = slice(feature, feature + 1)
        upper, lower = list(high), list(low)
        upper[at] = lower[at] = [bound]
        open_.append(([p for p in points if p[0][feature] <= bound], low, tuple(upper)))
        open_.append(([p for p in points if p[0][feature] > bound], tuple(lower), high))
    return leaves


def regression_boxes(rows: DataFrame, group: str, features: Sequence[str], target: str,
                     path: str) -> DataFrame:
    """Grow one tree per ``group`` from ``features`` to ``target`` until every leaf holds one
    combination of features, and keep its boxes as a table at ``path``.

    One row per leaf: ``group``, the leaf's ``features``, their bounds ``<feature>_above`` and
    ``<feature>_to``, and the mean ``target``. Rows with a null are ignored. A group's
    measurements go to one task: there should be thousands of them, not millions."""
    names = [group, *features, *[f"{f}_{end}" for f in features for end in ("above", "to")], target]

    def boxes(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        points = [(tuple(map(float, row[:-1])), Fraction(float(row[-1])))
                  for row in own[[*features, target]].itertuples(index=False, name=None)]
        none = (None,) * len(features)
        return pd.DataFrame([(key[0], *at, *[bound for pair in zip(low, high) for bound in pair], mean)
                             for at, low, high, mean in grow(points, none, none)], columns=names)

    numbers = ", ".join(f"`{name}` double" for name in names[1:])
    grown = (rows.select(group, *features, target).dropna().groupBy(group)
             .applyInPandas(boxes, f"`{group}` {rows.schema[group].dataType.simpleString()}, {numbers}"))
    # read back from files, so that Spark knows how small the table is
    grown.coalesce(1).write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def in_box(value: Column, feature: str) -> Column:
    """Whether ``value`` lies between a box's bounds of ``feature``."""
    above, to = F.col(f"{feature}_above"), F.col(f"{feature}_to")
    return (above.isNull() | (value > above)) & (to.isNull() | (value <= to))
