"""Counts, sums and percentages that follow the reports' null-handling and rounding rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0.

    Rounds half up to two places. Uses decimals because doubles misround values such as 1.005.
    """
    pct_expr = f"try_divide(cast({part} as decimal(19, 0)) * 100, cast({total} as decimal(19, 0)))"
    return F.expr(f"cast(round({pct_expr}, 2) as double)")


def finite_or_null(amount: str) -> Column:
    """Replace NaN and infinite amounts with null. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"if(abs({amount}) < double('infinity'), {amount}, null)")


def total_revenue() -> Column:
    """Sum the finite ``total_price`` values, returning 0 if there are none."""
    return F.coalesce(F.sum(finite_or_null("total_price")), F.lit(0.0))


def weighted_count_if(condition: Column | str, weight: str = "weight") -> Column:
    """Like ``count_if``, but count each matching row ``weight`` times."""
    condition = F.expr(condition) if isinstance(condition, str) else condition
    return F.coalesce(F.sum(F.when(condition, F.expr(weight))), F.lit(0))
