"""Tokenising text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than these five separators:
# space, tab, line feed, carriage return and form feed.  Vertical tab and
# no-break space are ordinary characters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(text: Column | str) -> Column:
    """The tokens of a text column, in order, as ``ARRAY<STRING>``; never holds an empty token."""
    return F.regexp_extract_all(F.col(text) if isinstance(text, str) else text,
                                F.lit(TOKEN_PATTERN), 0)
