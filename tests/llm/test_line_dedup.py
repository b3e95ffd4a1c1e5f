import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, concat, lit, sha2, spark_partition_id

from mergewright.llm.line_dedup import (
    LineDedupRule,
    apply_keep_bitmaps,
    build_keep_bitmaps,
    remove_common_lines,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    collect_multiset,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan

# Synthetic boilerplate, exactly 40 characters long.
BOILERPLATE_LINE = "Subscribe to our newsletter for more now"


def brute_force_line_dedup(rows: list[tuple], rule: LineDedupRule) -> Counter:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    sign = -1 if rule.keep_last else 1
    occurrences_by_line = defaultdict(set)
    for doc_id, text in rows:
        for position, line in enumerate(
            (text or "").split("\n") if doc_id is not None else ()
        ):
            occurrences_by_line[normalize(line)].add((sign * doc_id, position))
    canonical_occurrences = {
        line: min(occurrences)
        for line, occurrences in occurrences_by_line.items()
        if len(line) >= rule.min_chars
        and len({doc for doc, _ in occurrences}) >= rule.min_documents
    }
    results = Counter()
    key_length = 2 if rule.keep_once else 1
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if doc_id is None
            or normalize(line) not in canonical_occurrences
            or canonical_occurrences[normalize(line)][:key_length]
            == (sign * doc_id, position)[:key_length]
        ]
        results[
            doc_id,
            text if kept_lines == lines else "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return results


def assert_matches_brute_force(spark, rows: list[tuple], rule: LineDedupRule) -> None:
    cleaned = remove_common_lines(create_documents_df(spark, rows), rule)
    assert collect_multiset(
        cleaned, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(rows, rule)


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the intermediate DataFrames that an operator writes to Parquet."""
    captured = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: captured.append(writer._df) or write_parquet(writer, path),
    )
    return captured


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupRule(keep_last=True),
        LineDedupRule(),
        LineDedupRule(0, 1, keep_once=True),
        LineDedupRule(10, 2, True, True),
    ],
    ids=str,
)
def test_matches_brute_force_for_common_and_rare_lines(spark, at_scale, rule):
    rng = random.Random(1)
    shared_lines = [generate_text(rng, rng.randint(1, 12)) for _ in range(600)]

    def generate_line() -> str:
        content = rng.choice(
            [BOILERPLATE_LINE, "", generate_text(rng, 9), *rng.sample(shared_lines, 3)]
        )
        return (
            rng.choice(["", " ", "\t\v"])
            + rng.choice([content, content.upper()])
            + rng.choice(["", "\r", "\f "])
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.choice([1, 5, 150]))))
        for doc_id in range(-40, 80)
    ]
    assert_matches_brute_force(spark, rows, rule)


def test_thresholds_count_code_points_and_distinct_documents(spark):
    line_in_four_docs = "4" * 40
    short_line = "é" * 39
    non_bmp_line = "\U0001f600" * 40
    rows = [
        (
            n,
            (
                f"{short_line}\n{non_bmp_line}\n\xa0{BOILERPLATE_LINE}"
                if n
                else f"{short_line}\n{non_bmp_line}\n{BOILERPLATE_LINE}"
            ),
        )
        for n in range(5)
    ]
    rows += [(n, "\n".join([line_in_four_docs] * 3)) for n in range(5, 9)]
    cleaned = remove_common_lines(
        create_documents_df(spark, rows), LineDedupRule(keep_last=True)
    )
    assert_rows(
        cleaned.select("doc_id", "n_dropped"), [(n, int(n < 4)) for n in range(9)]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (n, BOILERPLATE_LINE) for n in (-(2**63), 1, 1, 2, 3, 2**63 - 1, None, None)
    ]
    rows += [
        (2, f"other\n{BOILERPLATE_LINE}\n"),
        (4, None),
        (5, ""),
        (6, "\n\n"),
        (None, None),
    ]
    rule = LineDedupRule(keep_last=True)
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "keep", "n_lines", "hash", "position", "line"
    )
    cleaned = remove_common_lines(docs, rule)
    assert collect_multiset(
        cleaned, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(rows, rule)
    assert_extra_columns_preserved(cleaned)
    assert remove_common_lines(create_documents_df(spark, [])).collect() == []


def test_sparse_bitmap_stores_only_words_with_dropped_lines(spark):
    lines = ["x"] * 100_000
    lines[1] = lines[63] = lines[6400] = BOILERPLATE_LINE
    bitmaps = build_keep_bitmaps(
        create_documents_df(spark, [(1, BOILERPLATE_LINE), (2, "\n".join(lines))]),
        LineDedupRule(min_documents=2),
    )
    assert_rows(bitmaps.select("doc_id", "keep"), [(2, [(0, 2**63 - 1 - 2), (99, -2)])])
    cleaned = apply_keep_bitmaps(create_documents_df(spark, [(2, "a\nb")]), bitmaps)
    assert_rows(cleaned, [(2, "a\nb", 2, 0, [])])


def test_removes_alternating_lines_from_very_long_text(spark):
    text = "\n".join(BOILERPLATE_LINE if i % 2 else str(i) for i in range(400_000))
    assert_matches_brute_force(
        spark, [(1, BOILERPLATE_LINE), (2, text)], LineDedupRule(min_documents=2)
    )


def test_skewed_line_is_range_partitioned_without_python_udfs_or_text_column(
    spark, at_scale, written
):
    docs = spark.range(6000).select(
        col("id").alias("doc_id"),
        concat(lit(f"{BOILERPLATE_LINE}\n"), sha2(col("id").cast("string"), 256)).alias(
            "text"
        ),
    )
    bitmaps = build_keep_bitmaps(docs, task_lines=1000)
    assert bitmaps.count() == 5999
    _, candidates = written
    assert (
        max(
            row["count"]
            for row in candidates.groupBy(spark_partition_id()).count().collect()
        )
        < 1500
    )
    assert re.findall(r"Arguments: (\w+)partitioning", physical_plan(candidates)) == [
        "range"
    ]
    assert not re.search(
        "Python|Pandas|Arrow", "".join(map(physical_plan, [*written, bitmaps]))
    )
    assert "text#" not in physical_plan(candidates) + physical_plan(bitmaps)
