"""Find the rows that differ between two copies of a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, isnull, when

from mergewright.operators.merge import compare_to_source
from mergewright.operators.range_checksums import find_suspects, row_fingerprint
from mergewright.workspace import materialize


def align_schemas(source: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Select the common columns from both DataFrames, using the target's column order and types."""
    common_fields = [field for field in target.schema if field.name in source.columns]
    cast_columns = [
        col(f"`{field.name}`").cast(field.dataType) for field in common_fields
    ]
    return source.select(*cast_columns), target.select(*cast_columns)


def diff_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Compare the common columns of two tables by a unique `key`, and return the keys whose rows differ.

    ``problem`` is "missing" or "extra" from the target's point of view, or "changed", in which case
    ``differing`` lists the columns. Only keys and 64-bit fingerprints from ranges with mismatched checksums
    are shuffled, and full rows are compared only where the fingerprints differ.
    """
    aligned = align_schemas(source, target)
    mismatched_ranges = find_suspects(*aligned, [key])
    source, target = (df.filter(mismatched_ranges.condition) for df in aligned)
    value_columns = [name for name in source.columns if name != key]

    fingerprint = row_fingerprint(target.schema.fields)
    diff_type = (
        when(isnull("arrived"), "missing")
        .when(isnull("sent"), "extra")
        .when(col("sent") != col("arrived"), "changed")
    )
    source_fingerprints = source.select(key, fingerprint.alias("sent"))
    target_fingerprints = target.select(key, fingerprint.alias("arrived"))
    joined = source_fingerprints.join(target_fingerprints, key, "full")
    diffs = materialize(
        joined.select(key, diff_type.alias("problem")).filter("problem IS NOT NULL")
    )

    changed = diffs.filter("problem = 'changed'")
    column_diffs = compare_to_source(
        *(df.join(changed, key, "left_semi") for df in (target, source)),
        key,
        value_columns,
    )
    return diffs.join(column_diffs, key, "left").withColumn(
        "differing", coalesce("differing", array())
    )
