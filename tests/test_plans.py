"""Physical plans keep filters and column pruning at the Parquet scan."""

from __future__ import annotations

from attrition.plans import dashboard


def scan_lines(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.split("\n") if "FileScan parquet" in line]


def test_slice_filters_reach_the_scan(spark, sf001):
    lines = scan_lines(dashboard.churn_slice(spark, sf001))
    assert lines
    scan = lines[0]
    assert "PushedFilters: [IsNotNull(SeniorCitizen)" in scan
    read = scan[scan.index("ReadSchema"):]
    assert "MonthlyCharges" not in read and "TotalCharges" not in read


def test_breakdown_reads_only_its_columns(spark, sf001):
    scan = scan_lines(dashboard.churn_breakdown(spark, sf001))[0]
    read = scan[scan.index("ReadSchema"):]
    for unused in ("TotalCharges", "MonthlyCharges", "customerID", "tenure"):
        assert unused not in read
