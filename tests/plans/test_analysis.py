import re
import shutil
import uuid
from datetime import date

import pytest
from pyspark.sql.functions import col

from mergewright.plans.finance.jobs import customer_revenue_12m
from mergewright.plans.loading.analysis import analyze
from mergewright.plans.quality.jobs import analyze_tables, table_statistics
from mergewright.session import spark_settings
from mergewright.sources.literals import create_small_dataframe
from mergewright.sources.schemas import TableSpec
from mergewright.sources.target import Target
from tests.support import assert_rows, physical_plan, collect_row_multiset, table


@pytest.fixture
def namespace() -> str:
    return f"test_{uuid.uuid4().hex}"


def get_estimated_row_counts(df) -> list[float]:
    """Return the optimiser's row count estimates for the tables that `df` reads, in ascending order."""
    return sorted(
        map(
            float,
            re.findall(r"Relation .*rowCount=([^,)]+)", physical_plan(df, "cost")),
        )
    )


def test_downstream_job_uses_stored_statistics_and_returns_same_rows(
    spark, data_root, target, namespace
):
    data_dir = str(data_root / "sf0.01")
    statistics_df = analyze_tables(
        spark, data_dir, catalog=namespace, target_dir=target.root
    )
    exact_stats = {
        (row.table_name, row.column_name): row
        for row in table_statistics(spark, data_dir).collect()
    }
    assert statistics_df.count() == len(exact_stats)
    for row in statistics_df.collect():
        expected = exact_stats[row.table_name, row.column_name]
        assert (row.row_count, row.null_count) == (
            expected.row_count,
            expected.null_count,
        )
        assert row.distinct_estimate == pytest.approx(expected.distinct_count, rel=0.2)

    revenue_df = customer_revenue_12m(spark, target.root)
    row_counts = sorted(
        exact_stats[name, "id"].row_count for name in ("invoices", "parties")
    )
    assert get_estimated_row_counts(revenue_df) == pytest.approx(row_counts, rel=0.01)
    assert not get_estimated_row_counts(customer_revenue_12m(spark, data_dir))
    assert collect_row_multiset(revenue_df) == collect_row_multiset(
        customer_revenue_12m(spark, data_dir)
    )


def test_statistics_enable_broadcast_join_after_selective_filter(
    spark, target, namespace
):
    target.replace(
        "numbers",
        spark.range(50_000).selectExpr("id", "sha2(string(id), 256) AS filler"),
    )

    def get_join_plan() -> str:
        numbers_df = target.current().read("numbers")
        with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
            return physical_plan(
                numbers_df.join(
                    numbers_df.filter("id < 10").toDF("other", "filler"), "filler"
                )
            )

    assert "BroadcastHashJoin" not in get_join_plan()
    analyze(draft := target.draft(), ["numbers"], namespace)
    draft.publish()
    assert "BroadcastHashJoin" in get_join_plan()


def test_analyzes_partitioned_table_and_avoids_stale_reads_after_copy_or_append(
    spark, target, tmp_path, namespace
):
    rows = [(day, date(2025, 1, day), [day]) for day in (1, 2, 3)]
    schema = "id int, day date, list array<int>"
    draft = target.draft()
    draft.append(
        "log", create_small_dataframe(spark, rows[:2], schema), part=col("day")
    )
    draft.declare(TableSpec("nothing", "list array<int>"))
    analyze(draft, ["log", "nothing"], namespace)
    release = draft.publish()
    assert (
        get_estimated_row_counts(release.read("log")) == [2]
        and release.read("nothing").collect() == []
    )
    assert_rows(release.read("log"), rows[:2])

    copied_df = (
        Target(spark, shutil.copytree(target.root, tmp_path / "copy"))
        .current()
        .read("log")
    )
    assert all("/copy/" in path for path in copied_df.inputFiles())
    draft = target.draft()
    draft.append(
        "log", create_small_dataframe(spark, rows[2:], schema), part=col("day")
    )
    assert_rows(draft.read("log"), rows)


def test_statistics_are_refreshed_after_files_are_appended(
    spark, tmp_path, target, namespace
):
    for count in (1, 2):
        table(spark, "deals", [{"id": count}]).write.mode("append").parquet(
            str(tmp_path / "deals.parquet")
        )
        analyze_tables(
            spark,
            str(tmp_path),
            tables=["deals"],
            catalog=namespace,
            target_dir=target.root,
        )
        deals_df = target.current().read("deals")
        assert get_estimated_row_counts(deals_df) == [count] == [deals_df.count()]
