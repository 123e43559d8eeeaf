"""Column expressions for derived film metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monetary amounts are summed in this type because a bigint sum can overflow.
EXACT_DECIMAL_TYPE = "decimal(38,0)"


def exact(amount: Column | str) -> Column:
    """Cast an amount to a decimal wide enough for any realistic sum or difference."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast(
        EXACT_DECIMAL_TYPE
    )


def decimal_or_zero(amount: Column | str) -> Column:
    """Cast an amount to decimal, treating null as zero."""
    return exact(F.coalesce(amount, F.lit(0)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def finite(score: Column) -> Column:
    """Return the score, or null if it is NaN or infinite."""
    return F.when(F.abs(score) < float("inf"), score)


def worldwide() -> Column:
    """Sum domestic and international gross, treating a single null as zero. Return null if both are null."""
    has_gross = (
        F.col("domestic_gross").isNotNull() | F.col("international_gross").isNotNull()
    )
    return F.when(
        has_gross,
        decimal_or_zero("domestic_gross") + decimal_or_zero("international_gross"),
    )


def total_cost() -> Column:
    """Sum production budget and marketing spend, treating null marketing spend as zero."""
    return exact("production_budget") + decimal_or_zero("marketing_spend")


def decade() -> Column:
    """Round the release year down to a multiple of ten."""
    return F.col("year") - F.pmod("year", F.lit(10))


def critic_pct_in_range() -> Column:
    return F.col("critic_score_pct").between(0, 100)


def score_in_range(score_col: str) -> Column:
    """Check that the score is between 0 and 10 inclusive. NaN is out of range."""
    return F.col(score_col).between(0, 10)
