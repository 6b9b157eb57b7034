"""Physical plans keep the properties the reports rely on at scale."""

from __future__ import annotations

import re

import pytest

from oracle import data_dir
from reelcount.operators.current import current_rentals
from reelcount.plans import reports
from reelcount.sources.tables import open_tables


@pytest.fixture(scope="module")
def t(spark):
    return open_tables(spark, data_dir("sf0.01"))


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", reports.REPORT_NAMES)
def test_reports_have_no_pair_products_or_python(t, capsys, name):
    plan = plan_of(getattr(reports, name)(t), capsys)
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
               "ArrowEvalPython"):
        assert op not in plan


@pytest.mark.parametrize("name", ["top_actors_in_category", "top_category_per_city"])
def test_bounded_ranks_limit_before_the_shuffle(t, capsys, name):
    plan = plan_of(getattr(reports, name)(t), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_current_rentals_use_hash_aggregation(t, capsys):
    plan = plan_of(current_rentals(t.rental), capsys)
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_rental_scan_reads_only_needed_columns(t, capsys):
    plan = plan_of(reports.top_actors_by_rental_hours(t), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    rental = [s for s in schemas if "rental_id" in s]
    assert rental and all("staff_id" not in s and "customer_id" not in s for s in rental)


def test_stock_weighted_report_sums_payments_per_staff_first(t, capsys):
    plan = plan_of(reports.top_category_by_store_payments(t), capsys)
    assert re.search(r"partial_sum\(amount", plan)
    assert "partial_count(1)" in plan
