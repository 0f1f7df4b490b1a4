"""Properties over generated settings: monotone thresholds, shares summing to 100,
and a policy that does not depend on Arrow batch size."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.config import Thresholds
from orderlens.operators import bottlenecks as bn
from orderlens.operators import kpis as kp
from orderlens.operators import policy as pol
from orderlens.operators import trends as tr
from orderlens.sources.orders import load_lines

from .conftest import tables


@pytest.fixture(scope="module")
def kpi_table(spark):
    lines = load_lines(spark, f"{tables('odd')}/order_lines.parquet")
    return kp.category_kpis(lines).cache()


limits = st.tuples(st.floats(0, 60), st.floats(0, 20), st.floats(0, 10), st.floats(0, 2e6))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(base=limits, raise_by=st.tuples(st.floats(0, 10), st.floats(0, 5), st.floats(0, 5), st.floats(0, 1e5)))
def test_raising_a_threshold_never_adds_a_bottleneck(kpi_table, base, raise_by):
    low = {r.category for r in bn.bottlenecks(kpi_table, Thresholds(*base)).collect()}
    higher = Thresholds(*[b + r for b, r in zip(base, raise_by)])
    high = {r.category for r in bn.bottlenecks(kpi_table, higher).collect()}
    assert high <= low


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_shares_sum_to_one_hundred(spark, data):
    lines = load_lines(spark, f"{tables(data)}/order_lines.parquet")
    total = sum(r.share_pct for r in tr.status_share(lines).collect())
    assert total == pytest.approx(100.0)
    per_category = kp.category_status_counts(lines).groupBy("category").sum("share_pct").collect()
    assert all(r[1] == pytest.approx(100.0) for r in per_category)


def test_policy_does_not_depend_on_arrow_batch_size(spark):
    lines = load_lines(spark, f"{tables('sf0.01')}/order_lines.parquet")
    before = sorted(pol.learn_policy(lines).collect(), key=repr)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        after = sorted(pol.learn_policy(lines).collect(), key=repr)
    finally:
        spark.conf.set(key, old)
    assert before == after
