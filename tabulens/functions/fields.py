"""Column expressions for parsing lines of fields delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulens.functions.scalars import finite_or_null

# Spark's cast also accepts non-decimal forms such as 1d or 0x1p3. Replacing the matched characters
# makes it reject them. NaN is left intact because casting it is faster than a failed cast.
# The characters are listed individually because Java matches a list much faster than ranges.
_NON_NUMERIC_PATTERN = r"[^0123456789eE+.\-Na \t\n\x0B\f\r]"


def has_more_fields_than(line: str, count: int) -> Column:
    """Check whether a line has more than `count` fields without splitting it. False for null."""
    return F.col(line).rlike(rf"\A\s*+(?:\S++\s++){{{count}}}+\S").eqNullSafe(True)


def split_fields(line: Column | str) -> Column:
    """Split a line into fields, ignoring leading and trailing whitespace."""
    return F.array_remove(F.split(line, r"\s+"), "")


def parse_numbers(line: Column | str) -> Column:
    """Parse a line's fields as doubles. Anything but a finite decimal number becomes null."""
    fields = split_fields(F.regexp_replace(line, _NON_NUMERIC_PATTERN, "?"))
    return F.transform(fields.try_cast("array<double>"), finite_or_null)
