"""String helpers for whitespace trimming, names and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, when

WHITESPACE_CHARS = " \t\r\n"
PLACEHOLDER_EMAIL = "unknown@example.invalid"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and newlines. Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def full_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Concatenate the first and last name with a single space, without trimming either."""
    return concat(first_name, lit(" "), last_name)


def email_or_placeholder(email: Column) -> Column:
    """Replace an empty or null email address with the placeholder."""
    return when(email != "", email).otherwise(PLACEHOLDER_EMAIL)


def is_missing_email(email: Column) -> Column:
    """Check whether the email address is null, empty or the placeholder."""
    return email_or_placeholder(email) == PLACEHOLDER_EMAIL


def is_well_formed_email(email: Column) -> Column:
    """Check for a local part, a single ``@`` and a dotted domain, with no whitespace."""
    allowed_char = f"[^@{WHITESPACE_CHARS}]"
    return email.rlike(
        rf"\A{allowed_char}++@(?={allowed_char}++\z){allowed_char}+\.{allowed_char}"
    )
