"""Rating measures: ratios, shares, tiers and the popularity label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamelens.schema import NO_NEGATIVE_EFFICIENCY, POPULARITY_THRESHOLD, RATING_TIERS, WORST_TIER


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as a double; null when den is 0 or either side is null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or(num, den, on_zero: float = NO_NEGATIVE_EFFICIENCY) -> Column:
    """num / den, but ``on_zero`` whenever den is exactly 0 (whatever num is)."""
    return F.when(_col(den) == 0, F.lit(float(on_zero))).otherwise(ratio(num, den))


def total(*cols) -> Column:
    """Sum of the columns; null when any is null."""
    out = _col(cols[0])
    for c in cols[1:]:
        out = out + _col(c)
    return out


def positive_share(pos="positive_ratings", neg="negative_ratings") -> Column:
    """positive / (positive + negative); null when the total is 0 or a count is null."""
    return F.try_divide(_col(pos).cast("double"), (_col(pos) + _col(neg)).cast("double"))


def tier(share, tiers=RATING_TIERS, worst: str = WORST_TIER) -> Column:
    """First tier whose lower bound the share reaches; null or low shares get ``worst``."""
    out = None
    for bound, label in tiers:
        cond = _col(share) >= F.lit(float(bound))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(worst))


def popularity_label(
    pos="positive_ratings", neg="negative_ratings", threshold: float = POPULARITY_THRESHOLD
) -> Column:
    """1 when neg is not 0 and pos / neg > threshold, else 0 (nulls give 0)."""
    above = ratio(pos, neg) > F.lit(float(threshold))
    return F.when(above, F.lit(1)).otherwise(F.lit(0)).cast("int")
