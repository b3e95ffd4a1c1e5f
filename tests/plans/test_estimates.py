"""Test sketch-based estimates against exact results."""

import pandas as pd
import pytest

from mergewright.plans.engagement.jobs import approx_monthly_visitors
from mergewright.plans.quality.jobs import approx_column_statistics
from mergewright.plans.workload.jobs import approx_statement_latency
from tests.support import assert_rows, physical_plan, write_tables


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.1"


def close_to(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_visitor_estimates_are_within_five_percent(spark, data_dir):
    page_views = pd.read_parquet(data_dir / "page_views.parquet")
    views_by_period = dict(
        list(page_views.groupby(page_views.created_at.dt.strftime("%Y-%m")))
    ) | {"ALL": page_views}
    expected = {
        period: close_to(list(views[["exec_id", "company_id", "cookie_id"]].nunique()))
        for period, views in views_by_period.items()
    }
    assert {
        period: counts
        for period, *counts in approx_monthly_visitors(spark, str(data_dir)).collect()
    } == expected


def test_monthly_and_overall_visitors_share_one_scan(spark, data_dir):
    estimates_df = approx_monthly_visitors(spark, str(data_dir))
    estimates_df.collect()
    assert "ReusedExchange" in physical_plan(estimates_df)


def test_empty_page_views_yield_zero_overall_visitors(spark, tmp_path):
    assert_rows(
        approx_monthly_visitors(spark, write_tables(tmp_path, page_views=[])),
        [("ALL", 0, 0, 0)],
    )


def test_column_estimates_include_frequent_values_and_exclude_rare_values(
    spark, data_dir
):
    estimates = approx_column_statistics(spark, str(data_dir)).collect()
    assert len(estimates) == 7
    for row in estimates:
        values = pd.read_parquet(
            data_dir / f"{row.table_name}.parquet", dtype_backend="pyarrow"
        )[row.column_name]
        frequencies = values.value_counts().rename(index=str) / len(values)
        assert (row.row_count, row.null_count, row.distinct_estimate) == (
            len(values),
            values.isna().sum(),
            close_to(len(frequencies)),
        )
        assert (
            set(frequencies[frequencies >= 0.02].index)
            <= set(row.common_values)
            <= set(frequencies[frequencies >= 0.01].index)
        )


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    calls = (
        pd.read_parquet(data_dir / "db_sessions.parquet")
        .drop_duplicates(["db_id", "captured_at", "pid"])
        .dropna(subset="exec_ms")
    )
    groups = dict(
        list(
            calls.groupby(
                [calls.captured_at.dt.date, calls.role_name.map(repr)]
            ).exec_ms
        )
    )
    estimates = approx_statement_latency(spark, str(data_dir)).collect()
    assert len(estimates) == len(groups)
    for day, role, count, *quantiles in estimates:
        latencies = groups[day, repr(role)]
        assert count == len(latencies)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert value in set(latencies)
            assert (
                (latencies < value).mean() - 0.005
                <= probability
                <= (latencies <= value).mean() + 0.005
            )
