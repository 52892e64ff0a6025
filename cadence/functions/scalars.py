"""Column-level helpers shared by the jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tempo as text: optional sign, digits with an optional point and optional
# digits, or a point and digits, then an optional exponent.  No spaces.
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

_MAX_DOUBLE = 1.7976931348623157e308

# Doubles at or beyond 2^52 in magnitude are whole numbers already.
_WHOLE_FROM = 4503599627370496.0


def decimal_text_value(text: Column) -> Column:
    """The finite double a decimal text denotes, else null.

    Rejects what a plain cast would accept: surrounding spaces, type
    suffixes ('120d'), 'NaN', 'Inf', hex, and values that overflow.
    """
    parsed = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(parsed.between(-_MAX_DOUBLE, _MAX_DOUBLE), parsed)


def round_half_away(x: Column) -> Column:
    """Round to a whole number, halves away from zero."""
    return F.round(x, 0)


def six_decimals(x: Column) -> Column:
    """Fixed-point text with six decimals, as printf's %f."""
    return F.format_string("%.6f", x)


def tempo_bin(x: Column) -> Column:
    """Whole-number bucket of a tempo: floor(x) for every finite double.

    Used as an equi-join key so that range conditions on tempo become a
    hash join on (key, bin) plus a residual BETWEEN filter.
    """
    return (
        F.when(F.abs(x) < F.lit(_WHOLE_FROM), F.floor(x).cast("double"))
        .otherwise(x)
    )


def window_bins(lo: Column, hi: Column) -> Column:
    """Buckets covering every tempo in [lo, hi] (hi - lo <= 3), distinct.

    floor(lo) + 0..4 covers the window for ordinary values; hi is added
    for magnitudes where whole numbers are no longer one apart.  Entries
    outside [bucket(lo), bucket(hi)] are nulled, so callers explode and
    drop nulls; no lambda is used, so the expression stays in generated code.
    """
    start = tempo_bin(lo)
    end = tempo_bin(hi)
    candidates = [start + F.lit(float(k)) for k in range(5)] + [end]
    return F.array_distinct(F.array(*[F.when((b >= start) & (b <= end), b) for b in candidates]))


def explode_bins(df, lo: str = "lo", hi: str = "hi", name: str = "bin"):
    """One row per covering bucket of each row's [lo, hi] window."""
    return (df.withColumn(name, F.explode(window_bins(F.col(lo), F.col(hi))))
            .where(F.col(name).isNotNull()))
