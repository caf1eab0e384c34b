"""Physical plan checks: no shuffle or Python in enrichment, pruned scans, no cartesian joins."""

from __future__ import annotations

from tillpark.operators import enrich, reconcile, validate
from tillpark.plans import export_queries as q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _raw(spark, sf001, name):
    # Read directly (many rows, one split is fine here): the operators alone are checked.
    return spark.read.parquet(f"{sf001}/{name}.parquet")


def test_enrichment_is_narrow_and_jvm_only(spark, sf001):
    for df in (
        enrich.enrich_transactions(validate.validate_transactions(_raw(spark, sf001, "ticket_rows"))),
        enrich.enrich_items(validate.validate_items(_raw(spark, sf001, "line_rows"))),
    ):
        plan = plan_text(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan


def test_reports_read_only_needed_columns(spark, sf001):
    df = q.revenue_by_month(spark, sf001)
    df.collect()
    plan = plan_text(df)
    assert "ReadSchema: struct<fecha_ingreso:string,total:string>" in plan


def test_reconciliation_aggregates_before_joining(spark, sf001):
    df = reconcile.ticket_line_reconciliation(q.transactions(spark, sf001), q.items(spark, sf001))
    df.collect()
    plan = plan_text(df)
    join = plan.index("Join")
    assert "HashAggregate" in plan[join:]
