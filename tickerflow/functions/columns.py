"""Reusable column expressions.

Everything here builds plain Catalyst expressions, so callers stay inside
whole-stage code generation.  Divisions are guarded explicitly because Spark
runs in ANSI mode, where a zero divisor raises instead of giving NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space: ASCII blanks and
# separators, NEL, no-break space and the Unicode space separators.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; Spark would otherwise sort it highest and spread it through sums."""
    c = col_or(c)
    return F.when(~F.isnan(c), c)


def strip_white_space(c: str | Column) -> Column:
    """Trim Unicode white space (tabs and no-break spaces included) from both ends."""
    return F.regexp_replace(col_or(c), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def leading_day(c: str | Column) -> Column:
    """Calendar date in the first ten characters (``yyyy-MM-dd``); NULL when not a real date."""
    return F.try_to_date(F.substring(col_or(c), 1, 10), "yyyy-MM-dd")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when the divisor is NULL or zero."""
    return F.try_divide(num, den)


def by_ticker(ticker: str = "ticker", date: str = "date") -> WindowSpec:
    """Rows of one ticker in date order: the time axis of the panel."""
    return Window.partitionBy(ticker).orderBy(date)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The row and its n-1 predecessors."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_frame(agg: Column, x: Column, w: WindowSpec, n: int) -> Column:
    """``agg`` over the trailing n rows, NULL until all n rows hold a non-null ``x``.

    Spark aggregates partial frames; rolling statistics in this library are
    defined only over complete frames.
    """
    frame = trailing(w, n)
    return F.when(F.count(x).over(frame) == n, agg.over(frame))


def average_rank(x: str | Column, partition: Sequence[str]) -> Column:
    """1-based ascending rank where ties share the mean of their positions; NULL for NULL x.

    ``rank()`` gives the first position of a tie group and a CURRENT ROW range
    frame counts its members; both use one window specification, so Spark
    evaluates them in a single sort.  NULLs sort last and so never shift the
    ranks of real values.
    """
    x = col_or(x)
    w = Window.partitionBy(*partition).orderBy(x.asc_nulls_last())
    ties = F.count(F.lit(1)).over(w.rangeBetween(Window.currentRow, Window.currentRow))
    return F.when(x.isNotNull(), F.rank().over(w) + (ties - 1) / 2.0)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as an aggregate, over rows where both sides are present.

    NULL with fewer than two pairs or when either side is constant, where
    ``corr`` would divide by zero.
    """
    x, y = col_or(x), col_or(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    value = F.try_divide(F.covar_samp(xs, ys), sx * sy)
    defined = (F.count(xs) >= 2) & (sx > 0) & (sy > 0)
    return F.when(defined, F.least(F.greatest(value, F.lit(-1.0)), F.lit(1.0)))


def rank_correlation(rx: str | Column, ry: str | Column) -> Column:
    """Pearson correlation of two average-tie rank columns, as an aggregate (Spearman's rho).

    Doubled average ranks are integers, so the sums run in exact integer
    arithmetic (up to 1.5 billion rows): a correlation that is zero
    is exactly zero, and its sign never depends on rounding.  NULL with
    fewer than two pairs or when either side is constant.
    """
    rx, ry = col_or(rx), col_or(ry)
    both = rx.isNotNull() & ry.isNotNull()
    a = F.when(both, (rx * 2).cast("long"))
    b = F.when(both, (ry * 2).cast("long"))

    def dec(c: Column) -> Column:
        return c.cast("decimal(38,0)")

    def sum_of_products(x: Column, y: Column) -> Column:
        # Sums over a date with millions of rows pass 64 bits, so both halves of the products are added up apart.
        high, low = F.shiftright(x * y, 32), (x * y).bitwiseAND(F.lit((1 << 32) - 1))
        return dec(F.sum(high)) * dec(F.lit(1 << 32)) + dec(F.sum(low))

    n, sa, sb = dec(F.count(a)), dec(F.sum(a)), dec(F.sum(b))
    sab, saa, sbb = sum_of_products(a, b), sum_of_products(a, a), sum_of_products(b, b)
    num = n * sab - sa * sb
    va = n * saa - sa * sa
    vb = n * sbb - sb * sb
    value = num.cast("double") / F.sqrt(va.cast("double") * vb.cast("double"))
    return F.when((F.count(a) >= 2) & (va > 0) & (vb > 0), value)
