"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, scale: int = 2) -> Column:
    """Round a double to ``scale`` places, half away from zero, as ``round(x * 10^s) / 10^s``.

    Scaling first makes a mean such as 17090.954999999998 (the double nearest
    to 17090.955) round up like the decimal it stands for.
    """
    m = float(10 ** scale)
    return F.round(col(c).cast("double") * F.lit(m), 0) / F.lit(m)


def percent(part, total, scale: int = 2) -> Column:
    """100 * part / total as a double rounded half away from zero; NULL when total is 0."""
    ratio = F.try_divide(F.lit(100.0).cast("double") * col(part).cast("double"), col(total).cast("double"))
    return round_half_away(ratio, scale)


def safe_ratio(num, den) -> Column:
    """num / den as a double; NULL when either side is NULL or den is 0."""
    d = col(den).cast("double")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(col(num).cast("double") / d)


def count_where(cond: Column) -> Column:
    """Number of rows where cond is true (NULL counts as false), as a bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def standin_pd(ext_source_2="EXT_SOURCE_2") -> Column:
    """A model-free probability of default in [0, 0.4] with many ties.

    pd = floor((1 - coalesce(EXT_SOURCE_2, 0.5)) * 200) / 500: the worse the
    external score, the higher the risk. Used to exercise the risk reports
    without a trained model.
    """
    return F.floor((F.lit(1.0) - F.coalesce(col(ext_source_2), F.lit(0.5))) * 200) / F.lit(500.0)
