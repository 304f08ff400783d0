"""Column expressions for raw feed text.

Every raw feed value is text exactly as received.  These helpers turn that
text into typed values without Python UDFs, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "no value" once surrounding white space is removed.
NULL_TOKENS = ["", "None", "Null", "NONE", "NULL"]

# White space removed from both ends of a value: space, tab, LF, CR, FF, VT.
EDGE_SPACE = " \t\n\r\f\x0B"
_EDGE = r"[ \t\n\r\f\x0B]*"
_WHOLE_NUMBER = rf"^{_EDGE}[+-]?[0-9]+{_EDGE}$"
_DECIMAL_NUMBER = rf"^{_EDGE}[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?{_EDGE}$"
_VALID_TS_PREFIX = "yyyy-MM-dd'T'HH:mm:ss"
# ISO instant: date, 'T' or space, time, optional fraction, optional Z or +hh:mm.
_ISO_INSTANT = rf"^{_EDGE}[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:[.][0-9]+)?(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})?{_EDGE}$"
# Start of nearly all time texts: nothing in it is removed before the time check.
_USUAL_TS_START = r"^[12][0-9]{3}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"

_SPACE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} "
_DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2}(:[0-9]{2})?)$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c: Column | str) -> Column:
    """Text with leading and trailing white space removed (NULL stays NULL)."""
    return F.btrim(_c(c), F.lit(EDGE_SPACE))


def _may_be_token(c: Column) -> Column:
    """False for text that starts neither with white space nor with the ``N`` of
    the null tokens.  Comparing first bytes is far cheaper than trimming."""
    return (c < "!") | ((c >= "N") & (c < "O"))


def is_null_token(c: Column | str) -> Column:
    """True when the value is NULL or trims to one of the null tokens."""
    c = _c(c)
    return c.isNull() | (_may_be_token(c) & stripped(c).isin(NULL_TOKENS))


def is_missing_required(c: Column | str) -> Column:
    """A required field is missing when NULL, exactly empty, or trims to 'None'.

    Zero, blanks and the other null tokens still count as present.
    """
    c = _c(c)
    return c.isNull() | (_may_be_token(c) & ((c == "") | (c.contains("None") & (stripped(c) == "None"))))


def normalise_null(c: Column | str) -> Column:
    """NULL for null tokens; any other text is kept untrimmed."""
    c = _c(c)
    return F.when(~is_null_token(c), c)


def to_bigint(c: Column | str) -> Column:
    """Whole decimal numbers (blanks around allowed) to BIGINT, else NULL."""
    c = _c(c)
    # The cast skips the white space that the pattern admits.
    return F.when(c.rlike(_WHOLE_NUMBER), c.try_cast("bigint"))


def decimal_text_to_double(c: Column | str) -> Column:
    """Decimal or exponent text (blanks around allowed) to DOUBLE, else NULL.

    The pattern admits no NaN or infinity text, so only an overflowing
    exponent can still give an infinity; :func:`finite` removes it.
    """
    c = _c(c)
    return F.when(c.rlike(_DECIMAL_NUMBER), c.try_cast("double"))


def finite(d: Column) -> Column:
    """NULL for NaN and infinities."""
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def to_double(c: Column | str) -> Column:
    """Decimal or exponent numbers to DOUBLE; NaN, infinities and junk give NULL."""
    return finite(decimal_text_to_double(c))


def is_valid_timestamp_text(c: Column | str) -> Column:
    """Timestamp gate: with every 'Z' and '.000' removed, the text must start
    with a real ``yyyy-MM-ddTHH:mm:ss``."""
    c = _c(c)
    cleaned = F.replace(F.replace(c, F.lit("Z"), F.lit("")), F.lit(".000"), F.lit(""))
    by_pattern = F.try_to_timestamp(F.substring(cleaned, 1, 19), F.lit(_VALID_TS_PREFIX))
    # A plain cast is several times faster than a pattern.
    found = F.when(c.rlike(_USUAL_TS_START), F.substring(c, 1, 19).try_cast("timestamp")).otherwise(by_pattern)
    return found.isNotNull()


def parse_instant(c: Column | str) -> Column:
    """Parse ISO time text (``T`` or space, optional fraction, optional ``Z`` or
    ``+hh:mm``; no offset means UTC) into a TIMESTAMP; other text gives NULL.

    The session time zone must be UTC (see :func:`fleetlens.session.prepare`).
    """
    c = _c(c)
    return F.when(c.rlike(_ISO_INSTANT), c.try_cast("timestamp"))


def repaired_instant(c: Column | str) -> Column:
    """The instant of time text that the timestamp gate rejects although it has
    only one meaning: a space instead of ``T``, or the day first, as in
    ``05/03/2026 08:00``.  NULL for other text and for dates that do not exist."""
    s = stripped(c)
    day_first = F.concat(F.regexp_replace(s, _DAY_FIRST, "$3-$2-$1 $4"), F.when(F.length(s) == 16, F.lit(":00")).otherwise(F.lit("")))
    return F.when(s.rlike(_SPACE_FORM), parse_instant(s)).when(s.rlike(_DAY_FIRST), parse_instant(day_first))


def clip(c: Column | str, n: int) -> Column:
    """First ``n`` characters, with NULL shown as the text 'None'."""
    return F.substring(F.coalesce(_c(c).cast("string"), F.lit("None")), 1, n)


def shown(c: Column | str) -> Column:
    """Value as text for messages, with NULL shown as 'None'."""
    return F.coalesce(_c(c).cast("string"), F.lit("None"))
