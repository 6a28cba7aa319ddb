"""String expressions for identifiers, campaign names and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerloom.sources.schemas import CUSTOMER_ID

TEST_MARKER = "TEST"
ACCOUNT_ID_LENGTH = 16

# Country prefix and suffix that the New Zealand systems add to merchant names.
COUNTRY_MARKERS = ("NZ ", " NZ")


def is_valid_member_id(column: str = CUSTOMER_ID) -> Column:
    """Check that an audience member ID is non-null and does not start with the test marker."""
    return ~F.col(column).startswith(TEST_MARKER)


def is_valid_recipient_id(column: str = CUSTOMER_ID) -> Column:
    """Check that a mailing platform ID is non-null and does not contain the test marker at any position."""
    return ~F.col(column).contains(TEST_MARKER)


def extract_account_id(column: str) -> Column:
    """Extract the trailing account ID from the case system's long account string."""
    return F.right(column, F.lit(ACCOUNT_ID_LENGTH))


def strip_country_markers(column: str) -> Column:
    """Remove all occurrences of the country markers from a merchant name."""
    name = F.col(column)
    for marker in COUNTRY_MARKERS:
        name = F.replace(name, F.lit(marker))
    return name


def format_name_parts(template: str, column: str = "campaign_name") -> Column:
    """Format the underscore-separated parts of a name with a template: '1-2' turns 'SG_Nov_EDM' into 'SG-Nov'.

    Each digit in the template is a 1-based part index. Missing parts are empty; a null name returns null.
    """
    name, separator = F.col(column), F.lit("_")
    parts = [
        (
            F.split_part(name, separator, F.lit(int(char)))
            if char.isdigit()
            else F.lit(char)
        )
        for char in template
    ]
    return F.concat(*parts)


def campaign_group(column: str = "campaign_name") -> Column:
    """Extract a promotional campaign's group from the first two parts of its name."""
    return format_name_parts("1-2", column)


def campaign_type(column: str = "campaign_name") -> Column:
    """Extract the lowercased mailing type, such as launch or reminder, from the last part of the name."""
    return F.lower(F.substring_index(column, "_", -1))


def format_thousands(column: str) -> Column:
    """Format a count with thousands separators for chart labels, such as '12,345'."""
    return F.format_number(column, 0)
