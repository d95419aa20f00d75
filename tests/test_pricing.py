from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvina.operators.regression_boxes import grow
from corvina.plans import advisor, pricing
from conftest import assert_same_rows, duck


@pytest.mark.parametrize("base_name", ["sf", "odd"])
@pytest.mark.parametrize("query,sql", [
    (pricing.bench_run_costs, pricing.BENCH_RUN_COSTS_SQL),
    (pricing.bench_sheet_cost_origin, pricing.BENCH_SHEET_COST_ORIGIN_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_prices_match_sql(spark, request, base_name, query, sql):
    base = request.getfixturevalue(base_name)
    assert_same_rows(query(spark, base), duck(base, sql), digits=9)


def _tree_answer(points, asked):
    """Prediction by descending the tree, growing only the branch that is asked for."""
    while True:
        splits = []
        for f in range(3):
            values = sorted({p[0][f] for p in points})
            for n, bound in enumerate((a + b) / 2 for a, b in zip(values, values[1:])):
                sides = [[t for p, t in points if (p[f] <= bound) == side] for side in (True, False)]
                error = sum(sum((t - sum(s) / len(s)) ** 2 for t in s) for s in sides)
                splits.append((error, f, n, bound))
        if not splits:
            return float(sum(t for _, t in points) / len(points))
        _, f, _, bound = min(splits)
        points = [p for p in points if (p[0][f] <= bound) == (asked[f] <= bound)]


@pytest.mark.parametrize("base_name", ["sf", "odd"])
def test_quotes_equal_the_tree(spark, request, base_name, tmp_path):
    base = request.getfixturevalue(base_name)
    quotes = pricing.cluster_plan_quotes(spark, base, str(tmp_path / "boxes")).toPandas()
    plans = duck(base, "SELECT DISTINCT * FROM cluster_plans")
    assert sorted(quotes.plan_id) == sorted(plans.plan_id)
    sheet = advisor.bench_long_form(spark, base).toPandas()
    points = {load: [((r.inst, r.core, r.ram), Fraction(r.time)) for r in own.itertuples()]
              for load, own in sheet.groupby("load")}
    lists = duck(base, "SELECT * FROM price_list ORDER BY published_at, list_id").to_dict("records")
    answers = {}
    for q in quotes.itertuples():
        asked = (q.workers, q.cores, q.ram)
        assert q.estimated == (asked not in {p for p, _ in points[q.load]})
        if (q.load, asked) not in answers:
            answers[q.load, asked] = _tree_answer(points[q.load], asked)
        if np.isnan(q.dataset_size):
            assert np.isnan(q.time)
        else:
            assert q.time == pytest.approx(answers[q.load, asked] * q.dataset_size / 10, rel=1e-12)
        found = [p for p in lists if q.planned_on is not None and p["valid_from"].date() <= q.planned_on
                 and not (p["valid_to"] == p["valid_to"] and p["valid_to"].date() < q.planned_on)]
        if not found or np.isnan(q.time):
            assert np.isnan(q.cost) and (found or np.isnan(q.list_id))
            continue
        p = found[-1]
        ram = q.ram * q.workers if p["ram_per_worker"] else q.ram
        assert q.list_id == p["list_id"] and q.cost == pytest.approx(
            q.time * (q.workers * q.cores * p["vcpu_second"] + ram * p["gb_second"]))


def test_boxes_cover_every_point_once():
    rng = np.random.default_rng(5)
    points = [(tuple(p), Fraction(int(t))) for p, t in zip(rng.integers(1, 6, (60, 3)).tolist(), rng.integers(0, 9, 60))]
    boxes = grow(points, (None,) * 3, (None,) * 3)
    for asked in rng.integers(-2, 9, (200, 3)).tolist():
        held = [mean for _, low, high, mean in boxes if all(
            (a is None or x > a) and (b is None or x <= b) for x, a, b in zip(asked, low, high))]
        assert held == [_tree_answer(points, asked)]


def test_quotes_join_boxes_by_broadcast(spark, sf, tmp_path, capsys):
    pricing.cluster_plan_quotes(spark, sf, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan and "BroadcastHashJoin [load" in plan


def test_no_list_covers_a_day(spark, sf, tmp_path):
    costs = pricing.bench_run_costs(spark, sf, str(tmp_path))
    uncovered = costs.where("list_id is null")
    report = spark.read.parquet(str(tmp_path / "unpriced_days"))
    assert report.agg(F.sum("runs")).first()[0] == uncovered.count() > 0
