"""Scalar column expressions used by the warehouse jobs.

All helpers return ``pyspark.sql.Column`` objects built from Spark's own
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# End date of an open type-2 version, and the two deleted_flg values.
OPEN_END = _dt.date(2999, 12, 31)
LIVE = "0"
DELETED = "1"

# Landed feed files: name prefix and extension per feed, with the date written
# DDMMYYYY between them (transactions_DDMMYYYY.txt and so on).
FEED_FILE_NAMES = {
    "transactions": ("transactions_", ".txt"),
    "terminals": ("terminals_", ".xlsx"),
    "passport_blacklist": ("passport_blacklist_", ".xlsx"),
}

# Accepted text form of an amount: optional minus, digits, optionally one
# decimal comma or dot followed by one or two digits.
AMOUNT_PATTERN = r"^-?[0-9]+([.,][0-9]{1,2})?\z"

# Accepted text form of a transaction time.
TRANS_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Characters removed by trim_outer: ASCII white space (tab, line feed, vertical
# tab, form feed, carriage return, space) and the Unicode space separators
# (no-break space, ogham space, the en quad to hair space range, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space).
WHITESPACE = "".join(chr(c) for c in [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_date(name: Column | str) -> Column:
    """The DDMMYYYY business date in a feed file name, null when absent or impossible.

    The date is the last ``_``-separated part of the name before its first
    dot. Plain string functions keep this cheap enough to run on every row.
    """
    stem = F.substring_index(_col(name), ".", 1)
    digits = F.substring_index(stem, "_", -1)
    return F.when(F.length(digits) == 8, F.try_to_date(digits, "ddMMyyyy"))


def feed_of_file(name: Column | str) -> Column:
    """The feed a file name belongs to, or null when the name matches no feed exactly.

    A name matches when it is the feed's prefix, eight date characters and the
    feed's extension, with the exact case.
    """
    name = _col(name)
    expr = None
    for feed, (prefix, suffix) in FEED_FILE_NAMES.items():
        hit = (name.startswith(prefix) & name.endswith(suffix)
               & (F.length(name) == len(prefix) + 8 + len(suffix))
               & F.substring(name, len(prefix) + 1, 8).rlike("^[0-9]{8}$"))
        expr = F.when(hit, F.lit(feed)) if expr is None else expr.when(hit, F.lit(feed))
    return expr


def valid_amount(text: Column | str) -> Column:
    """The amount as decimal(14,2) when its text has the accepted form and fits, else null."""
    text = _col(text)
    return F.when(text.rlike(AMOUNT_PATTERN), parse_amount(text))


def amount_is_valid(text: Column | str) -> Column:
    """True when the amount text has the accepted form and fits decimal(14,2)."""
    text = _col(text)
    return text.isNotNull() & text.rlike(AMOUNT_PATTERN) & parse_amount(text).isNotNull()


def parse_amount(text: Column | str) -> Column:
    """Amount text with a decimal comma or dot as decimal(14,2); null when it does not fit."""
    return F.replace(_col(text), F.lit(","), F.lit(".")).try_cast("decimal(14,2)")


def parse_trans_date(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as timestamp_ntz; null for other forms or impossible times."""
    text = _col(text)
    return F.when(text.rlike(TRANS_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def trim_outer(text: Column | str) -> Column:
    """Remove white space at both ends, keeping inner spaces."""
    return F.btrim(_col(text), F.lit(WHITESPACE))


def full_name(last: Column | str, first: Column | str, patronymic: Column | str) -> Column:
    """Last, first and patronymic joined by single spaces; null if any part is null."""
    return F.concat(_col(last), F.lit(" "), _col(first), F.lit(" "), _col(patronymic))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs; null versus value differs, null versus null does not."""
    if not left:
        return F.lit(False)
    return ~F.struct(*left).eqNullSafe(F.struct(*right))
