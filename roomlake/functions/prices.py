"""Price calculations and parsing. Amounts are in units of 10,000 won."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# At 5% annual interest, the monthly opportunity cost is 1/240 of the deposit.
DEPOSIT_MONTHS = 240

# 만 is the base unit, and 억 equals 10,000 base units.
_UNITS_PER_EOK = 10_000


def monthly_cost() -> Column:
    """Return ``rent`` plus the monthly opportunity cost of ``deposit``."""
    return F.col("deposit") / DEPOSIT_MONTHS + F.col("rent")


def exact_cost() -> Column:
    """Return an integer sort key for ``monthly_cost`` that avoids rounding and overflow."""
    return F.col("deposit") + F.col("rent").cast("decimal(19,0)") * DEPOSIT_MONTHS


def korean_amount(text: Column) -> Column:
    """Parse an amount from display text such as '500', '1억' or '1억 2000만'.

    Trailing digits are treated as 만. Text without an amount returns 0.
    """

    def sum_matches(pattern: str) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 1)
        zero = F.lit(0).cast("bigint")
        return F.aggregate(
            matches, zero, lambda acc, x: F.try_add(acc, x.try_cast("bigint"))
        )

    eok_amount = F.try_multiply(sum_matches("([0-9]+)억"), F.lit(_UNITS_PER_EOK))
    return F.try_add(eok_amount, sum_matches(r"([0-9]+)(?:만|\z)"))
