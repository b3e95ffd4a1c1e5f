from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from mergewright.sources.copy_text import read_copy_text, write_copy_text
from mergewright.sources.literals import create_small_dataframe
from tests.support import assert_rows, collect_row_multiset

TEXTS = st.none() | st.lists(
    st.sampled_from([*'\\\t\n\r\b\0"{}, tnNé\U0001f600', "NULL"]), max_size=8
).map("".join)


def read_lines(spark, directory, content, schema_ddl):
    (directory / "rows.txt").write_bytes(
        content if isinstance(content, bytes) else content.encode()
    )
    return read_copy_text(
        spark, str(directory / "rows.txt"), StructType.fromDDL(schema_ddl)
    )


def assert_round_trip(df, directory):
    write_copy_text(df, str(directory / "text"))
    assert collect_row_multiset(
        read_copy_text(df.sparkSession, str(directory / "text"), df.schema)
    ) == collect_row_multiset(df)


@given(
    rows=st.lists(
        st.tuples(TEXTS, st.none() | st.lists(TEXTS, max_size=4)),
        min_size=60,
        max_size=80,
    )
)
def test_arbitrary_strings_and_arrays_round_trip(spark, tmp_path_factory, rows):
    assert_round_trip(
        create_small_dataframe(spark, rows, "text string, list array<string>"),
        tmp_path_factory.mktemp("copy"),
    )


def test_other_types_and_long_values_round_trip(spark, tmp_path):
    values_by_type = {
        "bigint": -(2**63),
        "double": float("inf"),
        "decimal(38,10)": Decimal("-0.0000000001"),
        "boolean": False,
        "date": date(1900, 1, 1),
        "timestamp_ntz": datetime(2025, 3, 9, 2, 30, 0, 10),
        "timestamp": datetime(2025, 3, 9, 2, 30, 0, 10, UTC),
        "binary": b"\x00\\\xff",
        "array<float>": [0.1, None, -1e-30],
        "array<string>": ['\\"x' * 20_000, *["y"] * 20_000],
    }
    schema_ddl = ", ".join(
        f"c{index} {data_type}" for index, data_type in enumerate(values_by_type)
    )
    assert_round_trip(
        create_small_dataframe(
            spark,
            [tuple(values_by_type.values()), (None,) * len(values_by_type)],
            schema_ddl,
        ),
        tmp_path,
    )


def test_writes_files_in_copy_text_format(spark, tmp_path):
    df = create_small_dataframe(
        spark,
        [("a\tb\\N", None, True, ['"', None, "NULL"])],
        "a string, b string, c boolean, d array<string>",
    )
    write_copy_text(df, str(tmp_path / "text"))
    output_text = "".join(path.read_text() for path in tmp_path.glob("text/part-*"))
    assert (
        output_text
        == "\t".join([r"a\tb\\N", r"\N", "t", r'{"\\"",NULL,"NULL"}']) + "\n"
    )


def test_reads_unquoted_array_elements(spark, tmp_path):
    assert_rows(
        read_lines(
            spark, tmp_path, '{CFO,"a b",NULL}\tx\\by\n', "a array<string>, b string"
        ),
        [(["CFO", "a b", None], "x\by")],
    )


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    ("line", "columns", "complaint"),
    [
        ("1", "a int, b int", "expected 2 fields"),
        ("1\t2\t3", "a int, b int", "expected 2 fields"),
        ("1.5", "a int", "unreadable int"),
        ("yes", "a boolean", "unreadable boolean"),
        ("1000.00", "a decimal(5,2)", "unreadable decimal"),
        ("2025-01", "a timestamp_ntz", "unreadable timestamp"),
        ('{"open}', "a array<string>", "unreadable array"),
        ("{1,x}", "a array<int>", "unreadable int"),
        ("dangling\\", "a string", "escape"),
        (b"\xff", "a string", "UTF-8"),
    ],
)
def test_malformed_line_fails_entire_load(
    spark, tmp_path, target, line, columns, complaint
):
    with pytest.raises(Exception, match=complaint):
        target.replace("rows", read_lines(spark, tmp_path, line, columns))
    assert not target.current().tables
