"""Plan checks over the queries: every expression stays in the JVM (no Python UDF), no
join degenerates into a Cartesian product or nested loop, and the only single-task steps
are the final merge of global aggregates or windows over inputs of fixed size."""

from __future__ import annotations

import inspect

import pytest

from blotter.plans import exports, readings, records, shards

# Queries whose plan gathers rows in one task, with the bound that makes it safe.
BOUNDED_SINGLE_TASK = {
    "table_shape": "global aggregate",
    "sorted_type_counts": "one row per range partition",
    "location_shares": "global count",
    "column_missing_profile": "global aggregate",
    "overall_arrest_rate": "global aggregate",
    "domestic_rate": "global aggregate",
    "yearly_change": "26 years",
    "year_consistency_report": "global aggregate",
    "arrest_percentage_job": "global aggregate",
    "describe_readings": "global aggregate and range offsets",
    "approx_reading_quartiles": "global aggregate of sketches",
    "reading_profile_job": "global aggregates and range offsets",
}


def queries():
    out = []
    for module in (records, exports, shards, readings):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "root"] and not name.startswith("_"):
                if name not in ("records", "export_lines", "readings"):
                    out.append(pytest.param(fn, id=name))
    return out


@pytest.mark.parametrize("query", queries())
def test_plan_stays_in_the_jvm_and_bounded(spark, data_root_small, query):
    plan = query(spark, data_root_small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if "SinglePartition" in plan:
        assert query.__name__ in BOUNDED_SINGLE_TASK


def test_count_reads_only_its_column(spark, data_root_small):
    plan = records.counts_by_type(spark, data_root_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<primary_type:string>" in plan
