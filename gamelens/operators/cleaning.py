"""Cleaning operators and the catalogue cleaning chain.

Only ``dedupe`` shuffles.  It keeps the smallest copy of each key (columns compared
in table order, nulls first), computed with a ``min(struct(...))`` aggregate: the
choice does not depend on partitioning or task retries, and partial aggregation
collapses a heavily repeated key inside each task before the shuffle.  The other
steps are projections and filters that Catalyst fuses into the same stage; the
null-key filter is pushed below the dedupe because it reads only the grouping keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelens.functions.dates import release_year
from gamelens.schema import CleaningRules


def dedupe(df: DataFrame, keys, prefer=()) -> DataFrame:
    """One row per distinct ``keys`` (null equals null), all columns from one copy.

    The surviving copy is the smallest by ``prefer`` and then by the remaining
    columns in table order, ascending with nulls first.
    """
    keys = list(keys)
    prefer = [c for c in prefer if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in prefer]
    order = prefer + rest
    if not order:
        return df.dropDuplicates(keys)
    best = df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_copy"))
    return best.select(*[F.col(k) if k in keys else F.col(f"_copy.`{k}`").alias(k) for k in df.columns])


def drop_missing(df: DataFrame, cols=None) -> DataFrame:
    """Drop rows with a null (or, in floating columns, NaN) in any of ``cols``; all
    columns when None.

    Written as plain ``IS NOT NULL`` / ``NOT isnan`` conjunctions, which Catalyst pushes
    into the Parquet scan (and below a dedupe on the same keys).
    """
    keep = None
    for c in list(cols) if cols is not None else df.columns:
        present = F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            present = present & ~F.isnan(c)
        keep = present if keep is None else keep & present
    return df if keep is None else df.where(keep)


def fill_missing(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls in the given columns by their defaults; other values stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def coerce_int(df: DataFrame, cols, default: int = 0) -> DataFrame:
    """Make ``cols`` 32-bit ints; null, unparsable or out-of-range values become ``default``.

    Text is read as a number first, so ``'3.7'`` gives 3 and ``'-4'`` gives -4.
    """
    out = {}
    for c in cols:
        dtype = df.schema[c].dataType
        src = F.col(c).try_cast("double") if isinstance(dtype, T.StringType) else F.col(c)
        out[c] = F.coalesce(src.try_cast("int"), F.lit(default)).cast("int")
    return df.withColumns(out)


def non_negative(df: DataFrame, col: str, default: float = 0.0) -> DataFrame:
    """Keep values >= 0 (NaN included); negative, null or unparsable become ``default``."""
    value = F.col(col).try_cast("double")
    return df.withColumn(col, F.when(value >= 0, value).otherwise(F.lit(float(default))))


def clamp(df: DataFrame, col: str, lo: float = 0.0, hi: float = 100000.0) -> DataFrame:
    """Clamp to [lo, hi] as a double; null stays null."""
    value = F.col(col).try_cast("double")
    return df.withColumn(
        col,
        F.when(value > hi, F.lit(float(hi))).when(value < lo, F.lit(float(lo))).otherwise(value),
    )


def with_year(df: DataFrame, col: str = "release_date", out: str = "release_year", fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Add the year of a strictly parsed date; anything else gives null."""
    return df.withColumn(out, release_year(col, fmt))


def keep_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows whose ``col`` lies in [lo, hi]; nulls are dropped."""
    return df.where(F.col(col).between(lo, hi))


def clean_catalog(df: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """The whole cleaning chain, in order.

    dedupe on the keys, drop rows missing a key, fill age and company names, coerce
    rating counts to int, make price non-negative, clamp playtime, parse the release
    year, keep the year range, and default the platform list.  Idempotent.
    """
    lo, hi = rules.playtime_bounds
    ylo, yhi = rules.year_bounds
    return (
        df.transform(lambda d: dedupe(d, rules.keys))
        .transform(lambda d: drop_missing(d, rules.keys))
        .transform(lambda d: fill_missing(d, rules.numeric_defaults))
        .transform(lambda d: fill_missing(d, rules.text_defaults))
        .transform(lambda d: coerce_int(d, rules.rating_columns))
        .transform(lambda d: non_negative(d, rules.price_column))
        .transform(lambda d: clamp(d, rules.playtime_column, lo, hi))
        .transform(lambda d: with_year(d, rules.date_column, rules.year_column, rules.date_format))
        .transform(lambda d: keep_between(d, rules.year_column, ylo, yhi))
        .transform(lambda d: fill_missing(d, rules.platform_default))
    )
