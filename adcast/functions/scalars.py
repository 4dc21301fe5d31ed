"""Scalar column expressions: clipping, ratios, logs, calendar parts, bins.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Spark runs with ANSI semantics, so divisions use ``try_divide`` and yield null
where plain arithmetic would give an infinity or NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(c: Column, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Clamp to [lo, hi]; null stays null (``least``/``greatest`` would turn it into a bound)."""
    return F.when(c.isNull(), None).when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b, null when b is 0 or either side is null."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def log1p_ratio(a: Column, b: Column) -> Column:
    """ln(1 + a / b), null when the ratio is undefined or 1 + a / b is not positive."""
    r = safe_ratio(a, b)
    return F.when(r > -1, F.log1p(r))


def log_transform(c: Column, kind: str = "log1p") -> Column:
    """The log variants used on prices and targets.

    ``log1p``: ln(1 + x); ``log1p_eps``: ln(1 + x) + 0.001; ``log_eps``: ln(x + 0.001);
    ``log``: ln(x). A non-positive argument gives null, never -inf.
    """
    x = c.cast("double")
    if kind == "log1p":
        return F.when(x > -1, F.log1p(x))
    if kind == "log1p_eps":
        return F.when(x > -1, F.log1p(x) + 0.001)
    if kind == "log_eps":
        return F.when(x + 0.001 > 0, F.log(x + 0.001))
    if kind == "log":
        return F.when(x > 0, F.log(x))
    raise ValueError(f"unknown log kind {kind!r}")


def calendar_columns(d: Column) -> dict[str, Column]:
    """Calendar parts of a date in both numbering schemes.

    ``weekday`` counts Monday 0 to Sunday 6 and ``iso_week`` is the ISO 8601 week;
    ``weekday_sun1`` counts Sunday 1 to Saturday 7 and ``block_week`` numbers
    seven-day blocks from 1 January.
    """
    doy = F.dayofyear(d)
    wd = F.weekday(d)
    return {
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_year": doy,
        "iso_week": F.weekofyear(d),
        "weekday": wd,
        "weekday_name": F.date_format(d, "EEEE"),
        "weekend": F.when(wd.isNull(), None).otherwise((wd >= 5).cast("int")),
        "block_week": (F.floor((doy - 1) / 7) + 1).cast("int"),
        "weekday_sun1": F.dayofweek(d),
    }


def threshold_class(c: Column, t: float = 0.5, high: str | None = None, low: str | None = None) -> Column:
    """Two labelled classes around ``t`` (``>= t`` / ``< t``); null stays null."""
    high = high if high is not None else f">={t}"
    low = low if low is not None else f"<{t}"
    return F.when(c.isNull(), None).when(c >= t, F.lit(high)).otherwise(F.lit(low))


def bucketize_right_closed(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed bin (e[i], e[i+1]] holding ``c``; null outside the edges.

    Spark's ``Bucketizer`` is left-closed and would move edge values to the next bin.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    expr = F.when(c.isNull(), None)
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        expr = expr.when((c > lo) & (c <= hi), F.lit(lab))
    return expr


def equal_width_bin(x: Column, lo: Column, hi: Column, n: int) -> Column:
    """Left-closed equal-width bin 1..n of x in [lo, hi]; the maximum joins bin n.

    When lo equals hi every value is in bin 1.
    """
    width = (hi - lo) / n
    raw = F.floor(F.try_divide(x - lo, width)) + 1
    return (F.when(x.isNull(), None)
            .when(hi == lo, F.lit(1))
            .otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(n)))).cast("int")
