"""Column expressions shared by the batch, report and streaming jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and work the same on batch and streaming DataFrames. The wide
report expressions are also available as SQL expression text (the ``*_sql``
builders): a DataFrame with dozens of such columns is then defined in a
handful of calls into the JVM instead of thousands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; untrimmed, null if either part is null.

    ``concat`` (not ``concat_ws``) keeps the null: a roster line without a
    first or last name gives no usable name.
    """
    return F.concat(_col(first), F.lit(" "), _col(last))


def plain_name(name: Column | str) -> Column:
    """A name without slips of case and spacing: lower case, single spaces, none at the ends."""
    return F.lower(F.trim(F.regexp_replace(_col(name), " +", " ")))


def matchup_key(batter: Column | str, pitcher: Column | str) -> Column:
    """The stored key of a pairing: the two names joined with nothing between them."""
    return F.concat(_col(batter), _col(pitcher))


def exactly(c: Column | str, text: str) -> Column:
    """True when the text equals ``text`` exactly (case and spaces matter); never null."""
    return F.coalesce(_col(c) == F.lit(text), F.lit(False))


def is_set(c: Column | str) -> Column:
    """Form-field truth: anything but a missing value, ``''`` or ``'0'`` counts as set."""
    c = _col(c)
    return c.isNotNull() & ~c.isin("", "0")


def zero_sql(expr: str) -> str:
    """An absent counter cell reads as 0."""
    return f"coalesce({expr}, CAST(0 AS BIGINT))"


def zero(c: str) -> Column:
    return F.expr(zero_sql(f"`{c}`"))


def total_walks_sql(walk: str = "walk", iw: str = "iw") -> str:
    """The report's BB: unintentional plus intentional walks."""
    return f"{zero_sql(walk)} + {zero_sql(iw)}"


def total_walks(walk: str = "walk", iw: str = "iw") -> Column:
    return F.expr(total_walks_sql(walk, iw))


def hits_sql(h1b: str = "h1b", h2b: str = "h2b", h3b: str = "h3b", hr: str = "hr") -> str:
    """Singles, doubles, triples and home runs: the batting average's numerator."""
    return " + ".join(zero_sql(c) for c in (h1b, h2b, h3b, hr))


def hits(h1b: str = "h1b", h2b: str = "h2b", h3b: str = "h3b", hr: str = "hr") -> Column:
    return F.expr(hits_sql(h1b, h2b, h3b, hr))


def batting_average_sql(hit_count: str | None = None, at_bats: str = "ab") -> str:
    """Unrounded hits per at-bat; null when there are no at-bats."""
    hit_count = hit_count or hits_sql()
    ab = zero_sql(at_bats)
    return f"CASE WHEN {ab} > 0 THEN try_divide(CAST({hit_count} AS DOUBLE), CAST({ab} AS DOUBLE)) END"


def batting_average(hit_count: str | None = None, at_bats: str = "ab") -> Column:
    return F.expr(batting_average_sql(hit_count, at_bats))


def significant_text_sql(x: str, digits: int = 15) -> str:
    """Print a double like C's ``%.<digits>g``: ``digits`` significant digits, trailing
    zeros and a trailing point removed, exponent form outside [1e-4, 1e<digits>).

    ``format_number`` rounds the exact binary value, so the last digit agrees
    with C's printf where ``format_string('%.15g')`` does not.
    """
    magnitude = f"floor(log10(abs({x})))"
    fixed = f"regexp_replace(format_number({x}, CAST({digits - 1} - {magnitude} AS INT)), ',', '')"
    fixed = f"regexp_replace(regexp_replace({fixed}, '([.][0-9]*?)0+$', '$1'), '[.]$', '')"
    scientific = f"regexp_replace(format_string('%.{digits - 1}e', {x}), '[.]?0+e', 'e')"
    return (
        f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) WHEN {x} = 0 THEN '0' "
        f"WHEN {magnitude} < -4 OR {magnitude} >= {digits} THEN {scientific} ELSE {fixed} END"
    )


def average_text_sql(avg: str) -> str:
    """Display form of a batting average: ``'-'`` without at-bats, else 15 significant digits."""
    return f"coalesce({significant_text_sql(avg, 15)}, '-')"


def average_text(avg: str) -> Column:
    """``avg`` is a column name or SQL expression text."""
    return F.expr(average_text_sql(avg))

