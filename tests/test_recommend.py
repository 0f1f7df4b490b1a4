"""Recommendations and the flagged categories' policy agree with their parts."""

from orderlens.config import ACTIONS
from orderlens.operators import bottlenecks as bn
from orderlens.operators import kpis as kp
from orderlens.operators import policy as pol
from orderlens.plans import recommend as rec
from orderlens.sources.orders import load_lines

from .conftest import tables


def test_recommend_is_flagged_rows_with_the_first_best_action(spark):
    lines = load_lines(spark, f"{tables('odd')}/order_lines.parquet")
    got = rec.recommend(lines).collect()
    flagged = {r.category: r for r in bn.bottlenecks(kp.category_kpis(lines)).collect()}
    policy = {r.category: r for r in pol.learn_policy(lines).collect()}
    assert [r.category for r in got] == [r.category for r in sorted(
        flagged.values(), key=lambda r: (-r.revenue_loss, r.category))]
    for r in got:
        q = policy[r.category]
        values = [q.q_keep, q.q_upgrade, q.q_flag]
        assert r.best_recommendation == ACTIONS[values.index(max(values))]
        assert r.total_orders == flagged[r.category].total_orders


def test_bottleneck_policy_is_the_flagged_rows_of_the_policy(spark):
    lines = load_lines(spark, f"{tables('sf0.01')}/order_lines.parquet")
    got = {r.category: (r.q_keep, r.q_upgrade, r.q_flag) for r in rec.bottleneck_policy(lines).collect()}
    flagged = {r.category for r in bn.bottlenecks(kp.category_kpis(lines)).collect()}
    policy = {r.category: (r.q_keep, r.q_upgrade, r.q_flag) for r in pol.learn_policy(lines).collect()}
    assert set(got) == flagged
    assert all(got[c] == policy[c] for c in flagged)
