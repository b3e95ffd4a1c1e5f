r"""Read and write PostgreSQL's COPY text format using Spark expressions.

The format has one UTF-8 line per row, tab-delimited fields, ``\N`` for null and backslash escapes for
control characters. Spark's CSV source supports neither the escapes nor the array literals.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    explode,
    format_string,
    is_valid_utf8,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

NULL = r"\N"

# Maps each character that must be escaped to the letter that follows the backslash.
_ESCAPES = {"\t": "t", "\n": "n", "\r": "r"}
# Additional escapes that the database emits, so the reader must decode them too.
_OPTIONAL_ESCAPES = {"\b": "b", "\f": "f", "\v": "v"}

_ARRAY_ELEMENT = r'"(?:[^"\\]++|\\.)*+"|[^"\\,{}]++'
_ARRAY_LITERAL = rf"(?s)\A\{{(?:(?:{_ARRAY_ELEMENT})(?:,(?:{_ARRAY_ELEMENT}))*+)?\}}\z"
_KNOWN_ESCAPES_ONLY = r"\A(?:[^\\]++|\\[\\tnrbfv]|(?<![^\t])\\N(?![^\t]))*+\z"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

# Spark's casts silently pad or truncate dates and timestamps in other formats, which would hide corrupt data.
_TYPE_PATTERNS = {
    DateType: rf"\A{_DATE}\z",
    TimestampNTZType: rf"\A{_DATE} {_TIME}\z",
    TimestampType: rf"\A{_DATE} {_TIME}[-+][0-9:]+\z",
}


def write_copy_text(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory as files that ``COPY ... FROM`` accepts."""
    fields = [
        _encode_field(df[f"`{column.name}`"], column.dataType) for column in df.schema
    ]
    df.select(concat_ws("\t", *fields)).write.text(path, lineSep="\n")


def read_copy_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read COPY text files. A wrong field count or malformed value raises an error when an action evaluates it."""
    line = col("value")
    is_well_formed = is_valid_utf8(line) & line.rlike(_KNOWN_ESCAPES_ONLY)
    fields = when(is_well_formed, split(line, "\t")).otherwise(
        raise_error("invalid UTF-8 or escape")
    )
    # Wrapping the split in explode makes Spark evaluate it once per line instead of once per column.
    lines_df = spark.read.text(path, lineSep="\n").select(
        explode(array(fields)).alias("fields")
    )
    field_count = size("fields")
    error_message = format_string(
        f"expected {len(schema)} fields, found %d", field_count
    )
    validated_df = lines_df.filter(
        assert_true(field_count == len(schema), error_message).isNull()
    )
    return validated_df.select(
        *(
            _decode_field(col("fields")[index], column).alias(column.name)
            for index, column in enumerate(schema)
        )
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _encode_field(value: Column, data_type: DataType) -> Column:
    text = _to_text(value, data_type)
    if isinstance(data_type, (StringType, BinaryType, ArrayType)):
        text = _replace(text, "\\", "\\\\")
        for character, letter in _ESCAPES.items():
            text = _replace(text, character, f"\\{letter}")
    return coalesce(text, lit(NULL))


def _to_text(value: Column, data_type: DataType) -> Column:
    match data_type:
        case BooleanType():
            return when(value, "t").when(~value, "f")
        case BinaryType():
            return concat(lit(r"\x"), F.hex(value))
        case TimestampType():
            return date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSxxxxx")
        case AtomicType():
            return value.cast("string")
        case ArrayType(elementType=AtomicType() as element_type):
            elements = transform(
                value, lambda element: _quote(_to_text(element, element_type))
            )
            return concat(lit("{"), array_join(elements, ",", "NULL"), lit("}"))
    raise TypeError(f"bulk-copy text cannot hold {data_type.simpleString()}")


def _quote(text: Column) -> Column:
    return concat(lit('"'), regexp_replace(text, r'["\\]', r"\\$0"), lit('"'))


def _unquote(element: Column) -> Column:
    return when(element != "NULL", regexp_replace(element, r'(?s)\\(.)|"', "$1"))


def _decode_field(field: Column, column: StructField) -> Column:
    text = when(field != NULL, field)
    if isinstance(column.dataType, (StringType, BinaryType, ArrayType)):
        # A line never contains a newline, so use one to mark escaped backslashes while decoding the other escapes.
        text = _replace(text, "\\\\", "\\\n")
        for character, letter in (_ESCAPES | _OPTIONAL_ESCAPES).items():
            text = _replace(text, f"\\{letter}", character)
        text = _replace(text, "\\\n", "\\")
    return _from_text(text, column.dataType, column.name)


def _from_text(text: Column, data_type: DataType, column_name: str) -> Column:
    match data_type:
        case StringType():
            return text
        case BooleanType():
            value = when(text == "t", True).when(text == "f", False)
        case BinaryType():
            value = when(
                text.rlike(r"\A\\x(?:\p{XDigit}{2})*+\z"), unhex(substr(text, lit(3)))
            )
        case DateType() | TimestampNTZType() | TimestampType():
            value = when(
                text.rlike(_TYPE_PATTERNS[type(data_type)]), text.try_cast(data_type)
            )
        case AtomicType():
            value = text.try_cast(data_type)
        case ArrayType(elementType=AtomicType() as element_type):
            elements = regexp_extract_all(text, lit(f"(?s){_ARRAY_ELEMENT}"), 0)
            decoded = transform(
                elements,
                lambda element: _from_text(
                    _unquote(element), element_type, column_name
                ),
            )
            value = when(text.rlike(_ARRAY_LITERAL), decoded)
        case _:
            raise TypeError(f"bulk-copy text cannot hold {data_type.simpleString()}")
    parse_error = raise_error(
        f"unreadable {data_type.simpleString()} in column {column_name}"
    )
    return when(text.isNotNull(), coalesce(value, parse_error))
