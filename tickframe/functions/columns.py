"""Column expressions shared by the jobs.

All of these are native Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


# White-space characters trimmed from symbols and labels: space, tab, line feed,
# vertical tab, form feed, carriage return.
_WHITE_SPACE = " \t\n\x0b\f\r"


def trim_space(c: Column | str) -> Column:
    """Removes surrounding white space (spaces, tabs, line breaks), keeping inner text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(_WHITE_SPACE))


_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def finite_number(text: Column) -> Column:
    """Decimal text to double; null for anything else, such as ``5d``, ``0x1p3``, NaN or infinities."""
    x = F.when(trim_space(text).rlike(_DECIMAL), trim_space(text).try_cast("double"))
    return F.when(F.abs(x) != F.lit(float("inf")), x)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def series_window(*keys: str, order: str = "date") -> WindowSpec:
    """One ordered window per series; frames are taken from it with ``trailing``."""
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def full_frame(agg, x: Column, w: WindowSpec, n: int) -> Column:
    """``agg`` over the last ``n`` rows, but only when all ``n`` inputs are present.

    Spark aggregates a partial frame and skips nulls, whereas a rolling value
    is only defined on a full frame of non-missing inputs.
    """
    frame = trailing(w, n)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def ratio_change(new: Column, old: Column) -> Column:
    """``new / old - 1``; null when either is null or ``old`` is zero."""
    return F.try_divide(new, old) - F.lit(1.0)


def clip_positive(d: Column) -> Column:
    """``max(d, 0)`` that keeps a missing ``d`` missing."""
    return F.when(d.isNotNull(), F.greatest(d, F.lit(0.0)))


def up_label(ret: Column) -> Column:
    """1 when the return is above zero, else 0 (a flat return is 0)."""
    return F.when(ret > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def all_present(*cols: str) -> Column:
    """True when every named column is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
