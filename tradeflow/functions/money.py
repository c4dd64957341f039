"""Prices and turnover.

Warehouse prices are DECIMAL(10,2). A double price is converted through its
shortest decimal text (what ``str(price)`` prints), so 123.455 becomes 123.46
rounding half away from zero, the way a price typed as text would be stored.
Spark's double-to-decimal cast does exactly this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"
TURNOVER_TYPE = "decimal(15,2)"
# Exact sum of turnovers: Spark widens a DECIMAL(15,2) sum by ten digits.
TURNOVER_SUM_TYPE = "decimal(25,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_price(price: Column | str) -> Column:
    """DECIMAL(10,2) price, half away from zero from the shortest decimal text; NULL if it overflows."""
    return _col(price).try_cast(PRICE_TYPE)


def turnover(price_decimal: Column | str, volume: Column | str) -> Column:
    """Exact price x volume as DECIMAL(15,2); NULL when either input is NULL or it overflows."""
    return (_col(price_decimal) * _col(volume).cast("decimal(10,0)")).try_cast(TURNOVER_TYPE)


def round_half_even(price: Column | str, scale: int = 2) -> Column:
    """Round a double to ``scale`` places, ties to even on its shortest decimal text.

    0.125 gives 0.12 and 2.675 gives 2.68 (its text is exactly halfway), the same
    rule as NumPy's rounding of staged prices.
    """
    return F.bround(_col(price), scale)
