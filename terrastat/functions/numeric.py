"""Numeric column expressions.

Rounding follows NumPy: the binary double is scaled and then rounded half to
even (``rint``), which is what published chart tables expect.  Ratios never
raise under ANSI mode: a zero or missing divisor gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional leading minus, digits with an optional
# fraction, or a bare fraction.
PLAIN_NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A number as printed in statistical tables: optional leading minus, digits
# optionally grouped by thousands-separator commas, optional fraction.
PRINTED_NUMBER = r"^-?(([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int = 0) -> Column:
    """Round to ``places`` decimals the way NumPy does: ``rint(x * 10**n) / 10**n``."""
    scale = F.lit(10.0**places)
    return F.rint(_col(c) * scale) / scale


def to_integer(c: Column | str, kind: str = "long") -> Column:
    """Cast to an integer type, truncating toward zero; nulls pass through."""
    return _col(c).cast(kind)


def rescale(c: Column | str, factor: float) -> Column:
    """Multiply by a unit factor (``1e-6`` for persons to millions, ``1e9`` for billions)."""
    return _col(c) * F.lit(float(factor))


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double, null when ``b`` is zero or either side is null."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def share_pct(part: Column | str, other: Column | str) -> Column:
    """``part / (other + part) * 100``; null when either is null or the sum is 0."""
    p = _col(part)
    return safe_divide(p, _col(other) + p) * F.lit(100.0)


def pct_change(start: Column | str, end: Column | str) -> Column:
    """``(end - start) / start * 100``; null when either is null or start is 0."""
    s = _col(start)
    return safe_divide(_col(end) - s, s) * F.lit(100.0)


DECIMAL_NUMBER = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"


def parse_decimal(c: Column | str) -> Column:
    """Text to double for machine-written files: plain or scientific
    notation; missing tokens (``NA``, ``nan``, empty text) and junk give null."""
    s = F.trim(_col(c))
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def is_number_text(c: Column | str) -> Column:
    """True when a trimmed cell is a printed number (optional minus, optional
    thousands-separator commas, optional fraction)."""
    return F.trim(_col(c)).rlike(PRINTED_NUMBER)


def parse_number(c: Column | str, strip_hyphens: bool = False) -> Column:
    """Lenient parse of a text cell to double.

    A printed number (:func:`is_number_text`) loses its thousands separators;
    anything else (``--``, ``n/a``, ``12,34``, empty text, junk) becomes null.
    With ``strip_hyphens`` every hyphen and comma is removed first, so ``-2.5``
    reads as ``2.5``: the behaviour of the original published tables, kept for
    parity.
    """
    if strip_hyphens:
        s = F.trim(F.translate(_col(c), ",-", ""))
        return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))
    return F.when(is_number_text(c), F.trim(F.translate(_col(c), ",", "")).try_cast("double"))


def parse_number_strict(
    c: Column | str, missing: tuple[str, ...] = (), label: Column | str | None = None
) -> Column:
    """Strict parse: strip commas; null and empty text give null, and so do the
    given missing markers; any other text that is not a plain decimal number
    stops the job with an error naming the cell."""
    raw = _col(c)
    s = F.trim(F.regexp_replace(raw, ",", ""))
    is_missing = raw.isNull() | (s == F.lit(""))
    if missing:
        is_missing = is_missing | s.isin(list(missing))
    where = F.lit("") if label is None else F.concat(F.lit(" at "), _col(label).cast("string"))
    return (
        F.when(is_missing, F.lit(None).cast("double"))
        .when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))
        .otherwise(
            F.raise_error(F.concat(F.lit("not a number: '"), raw, F.lit("'"), where)).cast("double")
        )
    )
