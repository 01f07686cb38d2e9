"""Plan shape: scans prune columns and push filters, windows are partitioned,
and no Python runs outside the headline scorer."""

from __future__ import annotations

import re

from sentibar.operators import news as news_ops
from sentibar.plans import inputs, panel, prices, strategy
from sentibar.sources import landed


def physical(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_chain_shuffles_deduplicated_bars_once(spark, small):
    plan = physical(inputs.features(spark, small))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2
    assert exchanges[0].startswith("symbol") and "date" not in exchanges[0]
    assert "partial_max_by" in plan


def test_windows_are_partitioned(spark, small):
    for df in (inputs.features(spark, small), strategy.ledger(spark, small),
               panel.panel(spark, small)):
        plan = physical(df)
        for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
            assert not spec.startswith(("specifiedwindowframe", "RowFrame")), spec


def test_no_python_outside_the_scorer(spark, small):
    for df in (panel.panel(spark, small), strategy.sweep(spark, small),
               prices.price_features(spark, small)):
        plan = physical(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark, small):
    df = news_ops.news_scope_filter(landed.read_news_pages(spark, small))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "gettyImageUrl" not in plan and "relationships" not in plan
    latest = prices.latest_bar(spark, small)
    scan = [line for line in latest._jdf.queryExecution().executedPlan().toString()
            .splitlines() if "FileScan" in line][0]
    assert "adj_close" not in scan and "high" not in scan
