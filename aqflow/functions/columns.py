"""Column expressions shared by the operators.

All are built from Spark's own functions so they stay inside whole-stage
codegen; none of them runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aqflow import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, on the scaled binary value.

    ``rint(x * 10^n) / 10^n`` is how pandas rounds; Spark's ``bround`` works on
    the shortest decimal text instead and differs on values such as 1.005.
    """
    k = float(10**digits)
    return F.rint(_col(c) * F.lit(k)) / F.lit(k)


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero, on the scaled value (SQL rounding)."""
    k = float(10**digits)
    return F.round(_col(c) * F.lit(k), 0) / F.lit(k)


def aqi_band(c: Column | str,
             edges: Sequence[float] = config.AQI_EDGES,
             labels: Sequence[str] = config.AQI_LABELS) -> Column:
    """Left-closed AQI band of a PM2.5 value; NULL stays NULL and a negative is the top band."""
    v = _col(c)
    expr = None
    for upper, label in zip(edges[1:], labels[:-1]):
        cond = (v >= F.lit(edges[0])) & (v < F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(v.isNotNull(), F.lit(labels[-1]))


def dominant_pollutant(means: dict[str, Column],
                       candidates: Sequence[tuple[str, str]] = config.DOMINANT_CANDIDATES,
                       limits: dict[str, float] = config.LIMITS) -> Column:
    """Name of the largest mean/limit ratio among the candidates; earlier ones win ties.

    NULL ratios are skipped and the result is NULL when all are NULL.
    """
    entries = [
        F.struct(
            (means[m] / F.lit(float(limits[m]))).alias("ratio"),
            F.lit(-i).alias("order"),
            F.lit(name).alias("name"),
        )
        for i, (m, name) in enumerate(candidates)
    ]
    present = F.filter(F.array(*entries), lambda e: e["ratio"].isNotNull())
    return F.array_max(present)["name"]


def clamp(c: Column | str, lo: float, hi: float) -> Column:
    """Cap a value to [lo, hi]; NULL stays NULL (``least``/``greatest`` would turn it into a bound)."""
    v = _col(c)
    return F.when(v < F.lit(lo), F.lit(lo)).when(v > F.lit(hi), F.lit(hi)).otherwise(v)


def parse_number(c: Column | str, pattern: str = config.NUMBER_PATTERN) -> Column:
    """Double of a text that is a plain signed decimal; anything else (tokens, junk, NaN) is NULL."""
    v = _col(c)
    return F.when(v.rlike(pattern), v.try_cast("double"))


def is_number(c: Column | str, pattern: str = config.NUMBER_PATTERN) -> Column:
    """True when the text is a plain signed decimal number."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def parse_reading_time(c: Column | str, pattern: str = config.TS_PATTERN) -> Column:
    """Wall-clock reading time of a trimmed text in one of the accepted forms, else NULL.

    The pattern fixes the accepted layouts; ``try_cast`` then rejects impossible
    dates and times such as 2025-02-30 or month 13.
    """
    v = F.trim(_col(c))
    return F.when(v.rlike(pattern), v.try_cast("timestamp_ntz"))


def wall_micros(ts: Column | str) -> Column:
    """Microseconds of a wall-clock time since 1970, the same in any session time zone."""
    t = _col(ts)
    seconds = (F.unix_date(F.to_date(t)).cast("long") * 24 + F.hour(t)) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def month_key(ts: Column | str) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    t = _col(ts)
    # Padding takes a fraction of the time of a format string, but would cut a longer year.
    padded = F.concat(F.lpad(F.year(t).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(t).cast("string"), 2, "0"))
    return F.when(F.year(t).between(0, 9999), padded).otherwise(F.format_string("%04d-%02d", F.year(t), F.month(t)))


def month_abbr(month_no: Column | str) -> Column:
    """``Jan`` .. ``Dec`` for a month number 1 .. 12."""
    names = F.array(*[F.lit(m) for m in config.MONTH_ABBR])
    return F.element_at(names, _col(month_no).cast("int"))


def hour_label(hour: Column | str) -> Column:
    """``HH:00`` for an hour of day."""
    return F.format_string("%02d:00", _col(hour))


def is_weekend(ts: Column | str) -> Column:
    """Saturday or Sunday (Spark's ``weekday`` is 0 on Monday)."""
    return F.weekday(_col(ts)) >= F.lit(5)


def day_type(ts: Column | str) -> Column:
    return F.when(is_weekend(ts), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def wind_class(ws: Column | str,
               classes: Iterable[tuple[float, str]] = config.WIND_CLASSES,
               top: str = config.WIND_CLASS_TOP) -> Column:
    """Left-closed wind class; everything from the last edge up is the top class."""
    v = _col(ws)
    expr = None
    for upper, label in classes:
        expr = F.when(v < F.lit(upper), F.lit(label)) if expr is None else expr.when(v < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(top))


def safe_pct(num: Column, den: Column) -> Column:
    """100 * num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))
