"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from offspan.plans import alerts, detection


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def get_physical_plan(job):
        result = job(spark, awkward.path)
        capsys.readouterr()
        result.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(detection.threshold_split)
    assert "EqualTo(feed,monitor)" in plan
    assert (
        "ReadSchema: struct<point_id:bigint,batch_no:bigint,feed:string,features:array<double>>"
        in plan
    )


def test_top_outliers_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of(alerts.top_outliers))
