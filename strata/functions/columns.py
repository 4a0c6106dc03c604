"""Column expressions used by the cleaning and gold jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an order date as sent: a date, optionally a space or 'T' and a time.
ORDER_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(email: str | Column) -> Column:
    """Text after the first '@' up to the next '@' or the end.

    Case and spaces are kept; '' when nothing follows the '@'; NULL when the
    address is NULL or has no '@'. ``get`` returns NULL for a missing part
    instead of failing under ANSI mode.
    """
    return F.get(F.split(_col(email), "@"), 1)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def order_time(order_date: str | Column) -> Column:
    """Parse an order date as sent into a UTC timestamp.

    Surrounding white space is removed; the text must be 'YYYY-MM-DD',
    optionally followed by one space or 'T' and 'HH:MM:SS'. The wall-clock
    value is read as UTC. Other text, impossible dates and NULL give NULL.
    The zone is part of the parsed text, so the instant does not depend on the
    session time zone.
    """
    text = F.regexp_replace(_col(order_date), r"^\s+|\s+$", "")
    full = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))) \
        .otherwise(F.regexp_replace(text, "T", " "))
    parsed = F.try_to_timestamp(F.concat(full, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(text.rlike(ORDER_DATE_PATTERN), parsed)


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def normalized_email(email: str | Column) -> Column:
    """Trimmed, lower-cased address, or NULL when it lacks text on either side of its first '@'."""
    e = F.lower(F.regexp_replace(_col(email), r"^\s+|\s+$", ""))
    at = F.instr(e, "@")
    return F.when((at > 1) & (F.length(e) > at), e)


def typed_null(data_type: str) -> Column:
    """A NULL of the given SQL type, e.g. an open-ended ``end_date``."""
    return F.lit(None).cast(data_type)


def differs(left: Column, right: Column, null_safe: bool = True) -> Column:
    """True when two values differ; NULL versus a value counts as a change when null-safe."""
    if null_safe:
        return ~left.eqNullSafe(right)
    return left != right


def any_differs(left_prefix: str, right_prefix: str, cols: list[str], null_safe: bool = True) -> Column:
    """OR of :func:`differs` over tracked columns of two aliased relations."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | differs(F.col(f"{left_prefix}.{c}"), F.col(f"{right_prefix}.{c}"), null_safe)
    return cond


def timestamp_literal(value, data_type: str = "timestamp") -> Column:
    """A timestamp literal built from its text, so the Python process time zone plays no part.

    ``timestamp`` reads the text in the session time zone; ``timestamp_ntz``
    keeps it as a wall-clock value.
    """
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f") if hasattr(value, "strftime") else str(value)
    return F.lit(text).cast(data_type)
