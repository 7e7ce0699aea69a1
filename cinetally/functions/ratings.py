"""Expressions over rating entries and user ids.

Two notions of a rating are used.  A *present* rating is any non-null value,
NaN included; the JSON Lines jobs pool those.  A *usable* rating is a present
rating that is not NaN; the stored-document reports use that one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a user id that is a plain signed integer, as read by a 64-bit parser.
SIGNED_INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Text of a user id written canonically: no sign, no leading zero.
CANONICAL_ID_PATTERN = r"^(0|[1-9][0-9]*)$"
# Text that denotes an integer after trimming spaces: digits, optionally '.'
# followed by zeros only ("10", "010", "10.0").
DENOTED_INTEGER_PATTERN = r"^([0-9]+)(\.0*)?$"
# The half-star scale 0.5, 1.0, ..., 5.0.
HALF_STAR_SCALE = [x / 2 for x in range(1, 11)]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_as_long(user_id: Column | str) -> Column:
    """The id as a 64-bit integer when its text is an optional sign and digits, else null."""
    user_id = _c(user_id)
    return F.when(user_id.rlike(SIGNED_INTEGER_PATTERN), user_id.try_cast("long"))


def denoted_integer(user_id: Column | str) -> Column:
    """The integer an id denotes under the lenient rule ('10', '010', ' 10', '10.0'), else null."""
    trimmed = F.trim(_c(user_id), F.lit(" "))
    digits = F.regexp_extract(trimmed, DENOTED_INTEGER_PATTERN, 1)
    return F.when(trimmed.rlike(DENOTED_INTEGER_PATTERN), digits.try_cast("long"))


def is_usable(rating: Column | str) -> Column:
    """A rating that is present and not NaN."""
    rating = _c(rating)
    return rating.isNotNull() & ~F.isnan(rating)


def entry_ratings(ratings: Column | str, nan_counts: bool) -> Column:
    """The ratings of a document's array as ``ARRAY<DOUBLE>``, skipping null entries and null ratings.

    With ``nan_counts`` NaN ratings are kept (present ratings), otherwise they
    are left out (usable ratings).
    """
    def keep(e: Column) -> Column:
        ok = e.isNotNull() & e["rating"].isNotNull()
        return ok if nan_counts else ok & ~F.isnan(e["rating"])
    return F.transform(F.filter(_c(ratings), keep), lambda e: e["rating"])


def array_mean(values: Column) -> Column:
    """Arithmetic mean of an ``ARRAY<DOUBLE>``, summed left to right; null when empty."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(values) > 0, F.try_divide(total, F.size(values).cast("double")))


def document_mean(ratings: Column | str, nan_counts: bool) -> Column:
    """One document's own mean rating, computed in place without a shuffle.

    A single left-to-right pass over the entries carries (sum, count), so no
    intermediate array is built.
    """
    zero = F.struct(F.lit(0.0).alias("s"), F.lit(0).cast("long").alias("n"))

    def add(acc: Column, e: Column) -> Column:
        keep = e.isNotNull() & e["rating"].isNotNull()
        if not nan_counts:
            keep = keep & ~F.isnan(e["rating"])
        summed = F.struct((acc["s"] + e["rating"]).alias("s"), (acc["n"] + 1).alias("n"))
        return F.when(keep, summed).otherwise(acc)

    def finish(acc: Column) -> Column:
        return F.when(acc["n"] > 0, F.try_divide(acc["s"], acc["n"].cast("double")))

    return F.aggregate(_c(ratings), zero, add, finish)


def whole_part(value: Column) -> Column:
    """A finite double truncated toward zero, still a double; null for NaN and infinities."""
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(value.isNotNull() & finite, value - value % F.lit(1.0))
