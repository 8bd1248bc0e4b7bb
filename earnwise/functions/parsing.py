"""Column expressions that read numbers out of the survey's text columns.

All are built-in Spark expressions, so they run inside whole-stage code generation with no Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one decimal point (at least one
# digit), optional exponent. Guards the cast so that forms a cast would also accept, such as
# "1d", "nan", "inf" or "1_000", are treated as junk.
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# A whole number: optional sign and digits.
WHOLE = r"[+-]?[0-9]+"

# The same, matching whole texts only: unlike $, \z doesn't overlook a line feed at the end.
NUMBER_PATTERN, WHOLE_PATTERN = rf"^{NUMBER}\z", rf"^{WHOLE}\z"

CURRENCY_SUFFIX = " EUR"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(c: str | Column) -> Column:
    """Text read as a double after trimming blanks; anything that is not a plain number is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def strip_currency_text(c: str | Column) -> Column:
    """The text with every ``" EUR"`` removed (case-sensitive); null stays null."""
    return F.replace(_col(c), F.lit(CURRENCY_SUFFIX), F.lit(""))


def strip_currency(c: str | Column) -> Column:
    """Amount text such as ``198.56 EUR`` read as a number; junk becomes null."""
    return lenient_number(strip_currency_text(c))


def to_numeric(c: str | Column) -> Column:
    """Text read as a number, text that is not a number becoming null."""
    return lenient_number(c)


def drop_suffix_text(c: str | Column, n: int = 3) -> Column:
    """The text without its last ``n`` characters, whatever they are, then trimmed.

    A text of ``n`` characters or fewer becomes empty; null stays null.
    """
    x = _col(c)
    keep = F.length(x) - F.lit(n)
    return F.trim(F.when(keep > F.lit(0), F.substr(x, F.lit(1), keep)).otherwise(F.when(x.isNotNull(), F.lit(""))))


def suffix_cut_number(c: str | Column, n: int = 3) -> Column:
    """Suffix-cut parse: drop the last ``n`` characters and read a number, null when unreadable."""
    return lenient_number(drop_suffix_text(c, n))


def suffix_cut_unreadable(c: str | Column, n: int = 3) -> Column:
    """True for a present value that :func:`suffix_cut_number` cannot read."""
    return _col(c).isNotNull() & suffix_cut_number(c, n).isNull()


def strict_suffix_cut_number(c: str | Column, column_name: str, n: int = 3) -> Column:
    """As :func:`suffix_cut_number`, but an unreadable value fails the job with an error naming
    the column and the value."""
    x = _col(c)
    return F.when(
        suffix_cut_unreadable(x, n),
        F.raise_error(F.concat(F.lit(f"cannot read column {column_name} as a number: "), x)),
    ).otherwise(suffix_cut_number(x, n))


def positive_log(c: str | Column) -> Column:
    """Natural log where the value is above 0, else null."""
    x = _col(c)
    return F.when(x > F.lit(0), F.ln(x))


def cross_text(a: str | Column, b: str | Column, null_text: str = "nan", sep: str = "_") -> Column:
    """Two values joined as text with ``sep``, a null side written as ``null_text``."""
    return F.concat(
        F.coalesce(_col(a).cast("string"), F.lit(null_text)),
        F.lit(sep),
        F.coalesce(_col(b).cast("string"), F.lit(null_text)),
    )
