"""Split CSV lines and cast their fields. Malformed values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, split, when

# Matches one field and its trailing comma. Group 1 captures the value without enclosing quotes.
_FIELD_PATTERN = r'(?:"(?=[^"]*",))?((?<=")[^"]*|[^,]*)"?,'
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
)


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields. Only lines containing a quote use the slower regex."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def is_integer_column(name: str) -> bool:
    return name == "clicked" or name.endswith("_id")


def cast_field(name: str, text: Column) -> Column:
    """Cast ``text`` to the type inferred from the column name.

    Ids are 64-bit integers and ``clicked`` is 32-bit. Both accept an optional sign and ASCII
    digits, ignoring surrounding spaces. Columns ending in ``_at`` are UTC timestamps formatted as
    ``yyyy-MM-dd HH:mm:ss.SSS``. The regexes reject values that Spark's casts would accept, such as
    a date with no time.
    """
    if is_integer_column(name):
        return when(
            text.rlike(_INTEGER_PATTERN),
            text.try_cast("int" if name == "clicked" else "bigint"),
        )
    if name.endswith("_at"):
        return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    return text
