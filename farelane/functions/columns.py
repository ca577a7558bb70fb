"""Column expressions for cleaning, keys, dates and money.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of the member that stands for a missing dimension row.
UNKNOWN = "Unknown"
# Validity start given to current dimension rows so that earlier trips match.
BEGINNING_OF_TIME = "1900-01-01 00:00:00"
# Phone extension at the very end of a number: 'x' or 'X' then digits.
PHONE_EXTENSION_PATTERN = r"[xX][0-9]+\z"
# Everything that is not an ASCII digit.
NON_DIGIT_PATTERN = r"[^0-9]"
# Card payments whose status names an online channel; anything else is offline.
ONLINE_STATUSES = (("Success", "online_success"), ("Failed", "online_failed"), ("Pending", "online_pending"))
OFFLINE = "offline"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unknown_sk() -> Column:
    """Key of the Unknown member: lower-case hex SHA-256 of the text 'Unknown'."""
    return F.sha2(F.lit(UNKNOWN), 256)


def zero_money() -> Column:
    """0.00 as decimal(20,2), the sum of no fares where a total must not be NULL."""
    return F.lit(0).cast("decimal(20,2)")


def beginning_of_time() -> Column:
    return F.lit(BEGINNING_OF_TIME).cast("timestamp")


def email_domain(email: Column | str) -> Column:
    """Text after the first '@' up to the next '@' or the end; NULL without '@'."""
    return F.get(F.split(_col(email), "@"), 1)


def strip_phone_extension(phone: Column | str) -> Column:
    """Remove a trailing 'x'/'X' extension such as 'x12'; other text is kept."""
    return F.regexp_replace(_col(phone), PHONE_EXTENSION_PATTERN, "")


def phone_digits(phone: Column | str) -> Column:
    """Keep only ASCII digits ('' stays '', NULL stays NULL)."""
    return F.regexp_replace(_col(phone), NON_DIGIT_PATTERN, "")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def payment_channel(method: Column | str, status: Column | str) -> Column:
    """Online channel of a card payment by its exact status, else 'offline'."""
    method, status = _col(method), _col(status)
    expr = None
    for name, label in ONLINE_STATUSES:
        cond = (method == F.lit("Card")) & (status == F.lit(name))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OFFLINE)


def id_text(c: Column | str) -> Column:
    """An id as decimal text, the form dimension ids are stored and matched in."""
    return _col(c).cast("string")


def surrogate_key(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the trimmed id text; NULL stays NULL."""
    return F.sha2(F.trim(_col(c).cast("string")), 256)


def date_key(ts: Column | str, missing: int | None = -1) -> Column:
    """The UTC date of a timestamp as the integer yyyyMMdd; ``missing`` for NULL."""
    key = F.date_format(_col(ts), "yyyyMMdd").cast("int")
    return key if missing is None else F.coalesce(key, F.lit(missing))


def money(c: Column | str) -> Column:
    """A double amount as decimal(10,2), rounded half away from zero."""
    return _col(c).cast("decimal(10,2)")


def mean2(c: Column | str) -> Column:
    """The mean of a decimal column, rounded once, half away from zero, to two places."""
    total = F.sum(_col(c)).cast("decimal(28,10)")
    return F.round(F.try_divide(total, F.count(_col(c)).cast("decimal(20,0)")), 2).cast("decimal(20,2)")


def round2(c: Column | str) -> Column:
    """Round an aggregate half away from zero to two places, as decimal(20,2)."""
    return F.round(_col(c), 2).cast("decimal(20,2)")
