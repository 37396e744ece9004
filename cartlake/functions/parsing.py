"""Parse feed lines and cast their fields. Invalid values become null.

Spark's built-in casts are more lenient than the feed format allows (they accept ``1e3`` as a price
and ``2024`` as a date), so each value is validated against a regex before it is cast.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    find_in_set,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    rtrim,
    struct,
    transform,
    when,
)

from cartlake.schemas import MONEY_TYPE

SIGNED_INTEGER_PATTERN = "[+-]?[0-9]+"
MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
# Two-digit years at or above the pivot map to the 1900s, and those below it to the 2000s.
CENTURY_PIVOT = "70"
# Matches an optional leading quoted section, then everything up to the next comma.
_CSV_FIELD_PATTERN = r'((?:"(?:[^"]++|"")*+")?+[^,]*+),'
_QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"[ \t]*\z'


def parse_csv_line(line: Column, field_names: Sequence[str]) -> Column:
    """Parse the leading fields of a CSV line into a struct of strings.

    Empty fields become null. Quotes inside a quoted field are escaped by doubling.

    Spark's CSV parser treats some characters specially and limits the number of fields. Splitting
    with a regex instead preserves every character and handles lines of any length.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1"), lit('""'), lit('"')
        )
        return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))

    def to_struct(fields: Column) -> Column:
        return struct(
            *(unquote(get(fields, i)).alias(name) for i, name in enumerate(field_names))
        )

    terminated_line = concat(rtrim(line, lit("\r")), lit(","))
    # Bind the fields to a lambda variable so the line is split once rather than once per field.
    return transform(
        array(regexp_extract_all(terminated_line, lit(_CSV_FIELD_PATTERN), 1)),
        to_struct,
    )[0]


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(matches(text, pattern), text.try_cast(data_type))


def parse_id(text: Column) -> Column:
    """Parse unsigned ASCII digits as a bigint, or null on overflow."""
    return _cast_if_matches(text, "[0-9]+", "bigint")


def parse_quantity(text: Column) -> Column:
    """Parse an optionally signed integer as an int, or null on overflow."""
    return _cast_if_matches(text, SIGNED_INTEGER_PATTERN, "int")


def parse_money(text: Column) -> Column:
    """Parse a plain decimal number, rounding half away from zero to cents."""
    return _cast_if_matches(text, rf"{SIGNED_INTEGER_PATTERN}(\.[0-9]+)?", MONEY_TYPE)


def parse_rating(text: Column) -> Column:
    """Parse a single-digit rating from 1 to 5."""
    return _cast_if_matches(text, "[1-5]", "int")


def parse_iso_date(text: Column) -> Column:
    """Parse a valid year-month-day date such as ``2024-03-07`` or ``2024-3-7``."""
    return regexp_substr(text, lit(r"\A(?!0000)\d{4}-\d\d?-\d\d?\z")).try_cast("date")


def parse_mixed_date(text: Column) -> Column:
    """Parse a valid date in any of six formats. Numeric formats put the month before the day.

    These all parse to the same date: ``7-Mar-24``, ``March 7, 2024``, ``3/7/24``, ``3/7/2024``,
    ``3-7-2024`` and ``2024-3-7``.
    """
    short_month_pattern = r"(\d\d?)-([A-Za-z]{3})-(\d\d)"
    day, month, year = _extract_groups(text, short_month_pattern)
    month = _month_number(month, [name[:3] for name in MONTH_NAMES])
    iso = when(
        matches(text, short_month_pattern),
        concat_ws("-", _expand_two_digit_year(year), month, day),
    )

    long_month_pattern = r"([A-Za-z]+) (\d\d?), (\d{4})"
    month, day, year = _extract_groups(text, long_month_pattern)
    month = _month_number(month, MONTH_NAMES)
    iso = iso.when(matches(text, long_month_pattern), concat_ws("-", year, month, day))

    short_year_pattern = r"(\d\d?)/(\d\d?)/(\d\d)"
    month, day, year = _extract_groups(text, short_year_pattern)
    iso = iso.when(
        matches(text, short_year_pattern),
        concat_ws("-", _expand_two_digit_year(year), month, day),
    )

    long_year_pattern = r"(\d\d?)([/-])(\d\d?)\2(\d{4})"
    iso = iso.when(
        matches(text, long_year_pattern),
        regexp_replace(text, long_year_pattern, "$4-$1-$3"),
    )
    return parse_iso_date(iso.otherwise(text))


def _extract_groups(text: Column, pattern: str) -> list[Column]:
    return [regexp_extract(text, pattern, group) for group in (1, 2, 3)]


def _expand_two_digit_year(year: Column) -> Column:
    return concat(when(year >= CENTURY_PIVOT, "19").otherwise("20"), year)


def _month_number(name: Column, month_names: list[str]) -> Column:
    """Map a month name to 1 through 12. Unknown names map to 0, which fails date parsing."""
    return find_in_set(lower(name), lit(",".join(month_names))).cast("string")
