"""Order-independent arithmetic: exact sums and means rounded half away from zero.

Double sums depend on the order rows are added, so the same table could give
two different averages on two runs.  Fares, ratings and coordinates carry at
most six decimals, so the aggregates below work in whole millionths: each
value becomes a 64-bit integer, split into a high and a low part that are
summed separately (neither sum can overflow), and the two sums are combined
exactly once per group.  The mean is then rounded to two places half away
from zero with integer division.  Everything per row is long arithmetic
inside whole-stage codegen.

A value that is no whole number of millionths is summed as a decimal with
twelve places instead, and both totals are added.  Values that a decimal
can't hold (NaN, infinities, and 1e16 or more, where doubles are whole
numbers) are summed as doubles and added last, so NaN propagates as in plain
``avg``.  The way is chosen value by value: an odd value never changes how
the rest of its group is summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICRO = 1_000_000
_LIMIT = 9.0e9
_LOW_BITS = 20
_LOW_MASK = (1 << _LOW_BITS) - 1
_DEC = "decimal(38,0)"
_PLACES = 12
_FINE = f"decimal(28,{_PLACES})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of a / b for non-negative integral a and positive integral b."""
    a, b = a.cast(_DEC), b.cast(_DEC)
    return (a - F.pmod(a, b)) / b


def _half_away(total: Column, divisor: Column) -> Column:
    """round(total / divisor) half away from zero, for integral columns (divisor > 0)."""
    t, d = total.cast(_DEC), divisor.cast(_DEC)
    q = _floor_div(F.abs(t) * F.lit(2) + d, d * F.lit(2))
    return F.when(t < 0, -q).otherwise(q)


def _sums(c: str | Column, floating: bool, places: int = 0) -> dict[str, Column]:
    """Aggregates that hold the exact sum of one column: its count, what ``_total`` adds up, and the ``rest`` in doubles."""
    x = _col(c)
    if not floating:
        whole = F.sum((x * F.lit(10**places)).cast(_DEC) if places else x.cast(_DEC))
        return {"n": F.count(x), "whole": whole, "high": F.lit(0).cast("long"), "low": F.lit(0).cast("long"),
                "fine": F.lit(0).cast(f"decimal(38,{_PLACES})"), "rest": F.lit(None).cast("double")}
    x = x.cast("double")
    micros = F.when(F.abs(x) < F.lit(_LIMIT), F.floor(x * F.lit(float(_MICRO)) + F.lit(0.5)))
    is_whole = F.coalesce(micros / F.lit(float(_MICRO)) == x, F.lit(False))
    fine = F.when(~is_whole, x.try_cast(_FINE))
    return {"n": F.count(x), "whole": F.lit(None).cast(_DEC),
            "high": F.sum(F.when(is_whole, F.shiftright(micros, _LOW_BITS))), "low": F.sum(F.when(is_whole, micros.bitwiseAND(F.lit(_LOW_MASK)))),
            "fine": F.coalesce(F.sum(fine), F.lit(0)).cast(f"decimal(38,{_PLACES})"), "rest": F.sum(F.when(~is_whole & fine.isNull(), x))}


def _total(high: Column, low: Column, fine: Column) -> Column:
    """The sum of a floating column in units of 10**-12."""
    fine_whole = F.floor(fine)
    return (_zero(high) * F.lit((1 << _LOW_BITS) * 10**(_PLACES - 6)) + _zero(low) * F.lit(10**(_PLACES - 6))
            + fine_whole.cast(_DEC) * F.lit(10**_PLACES) + ((fine - fine_whole).cast(f"decimal({_PLACES + 1},{_PLACES})") * F.lit(10**_PLACES)).cast(_DEC))


def _rounded(sums: dict[str, Column], floating: bool, places: int, count: Column | None) -> Column:
    """The sum over ``count`` (or 1) as a double rounded to 2 places; null without values."""
    total, unit = (_total(sums["high"], sums["low"], sums["fine"]), 10**_PLACES) if floating else (sums["whole"], 10**places)
    found = _to_hundredths(total, unit, count)
    if floating:
        rest = sums["rest"] if count is None else sums["rest"] / count
        found = F.when(sums["rest"].isNull(), found).otherwise(found + F.round(rest, 2))
    return F.when(sums["n"] > 0, found)


def exact_sums(c: str | Column, floating: bool = True, places: int = 0) -> Column:
    """Aggregate: what ``mean_of_sums`` needs, as a struct, for rounding in a later step."""
    down = 10**(_PLACES - 2) if floating else max(1, 10**places // 100)
    up = 1 if floating else max(1, 100 // 10**places)
    parts = {**_sums(c, floating, places), "up": F.lit(up).cast(_DEC), "down": F.lit(down).cast(_DEC)}
    return F.struct(*[v.alias(k) for k, v in parts.items()])


def added_sums(sums: str) -> Column:
    """Aggregate: the ``exact_sums`` of all rows together, from a column of those of each part."""
    kinds = {"n": "long", "whole": _DEC, "high": "long", "low": "long", "fine": f"decimal(38,{_PLACES})", "rest": "double"}
    return F.struct(*[F.sum(f"{sums}.{k}").cast(kind).alias(k) for k, kind in kinds.items()],
                    *[F.max(f"{sums}.{k}").alias(k) for k in ("up", "down")])


def mean_of_sums(sums: str) -> Column:
    """The mean that ``exact_mean_2dp`` gives, from a column of ``exact_sums`` of any kind."""
    return _of_sums(sums, F.col(f"{sums}.n"))


def total_of_sums(sums: str) -> Column:
    """The sum that ``exact_sum_2dp`` gives, from a column of ``exact_sums``."""
    return _of_sums(sums, F.lit(1))


def _of_sums(sums: str, count: Column) -> Column:
    part = {k: F.col(f"{sums}.{k}") for k in ("n", "whole", "high", "low", "fine", "rest", "up", "down")}
    total = F.coalesce(part["whole"], _total(part["high"], part["low"], part["fine"]))
    found = _half_away(total * part["up"], count.cast(_DEC) * part["down"]).cast("double") / F.lit(100.0)
    return F.when(part["n"] > 0, F.when(part["rest"].isNull(), found).otherwise(found + F.round(part["rest"] / count, 2)))


def _zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(_DEC)


def _to_hundredths(total: Column, unit: int, count: Column | None) -> Column:
    """total (in 1/unit) divided by count (or 1), as a double rounded to 2 places."""
    count = F.lit(1) if count is None else count
    if unit >= 100:
        return _half_away(total, count.cast(_DEC) * F.lit(unit // 100)).cast("double") / F.lit(100.0)
    return _half_away(total.cast(_DEC) * F.lit(100 // unit), count).cast("double") / F.lit(100.0)


def exact_sum_2dp(c: str | Column, floating: bool = True) -> Column:
    """Aggregate: the exact sum rounded to 2 places, as double (null if no values)."""
    return _rounded(_sums(c, floating), floating, 0, None)


def exact_mean_2dp(c: str | Column, floating: bool = True, places: int = 0) -> Column:
    """Aggregate: the exact mean of non-null values rounded to 2 places, as double.

    ``places`` is the scale of a decimal column.
    """
    sums = _sums(c, floating, places)
    return _rounded(sums, floating, places, sums["n"])


def half_up_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` for non-negative integers, rounded half up to 2 places.

    Integer arithmetic keeps the rounding exact at any magnitude; a zero
    ``whole`` gives null.
    """
    num, den = part.cast(_DEC), whole.cast(_DEC)
    hundredths = _floor_div(num * F.lit(20000) + den, den * F.lit(2))
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(hundredths.cast("double") / F.lit(100.0))


def ratio_pct_2dp(numerator: str | Column, denominator: str | Column) -> Column:
    """Percentage of two counts, rounded half up to 2 places; null when the denominator is 0."""
    return half_up_pct(_col(numerator), _col(denominator))


def percent_of_rows_2dp(part: str | Column, rows: str | Column) -> Column:
    """Percentage of a table's rows, rounded half up to 2 places; 0 for an empty table."""
    pct = ratio_pct_2dp(part, rows)
    return F.when(_col(rows) == 0, F.lit(0.0)).otherwise(pct)
