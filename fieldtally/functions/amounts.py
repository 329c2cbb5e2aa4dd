"""Exact sums, ratios and productivity tiers. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldtally.config import PREMIUM_LIMIT, TIER_FLOORS

AMOUNT_TYPE = "decimal(28,4)"


def total(value: str, where: str | None = None, as_type: str = AMOUNT_TYPE) -> Column:
    """Sum ``value`` over rows matching ``where``, returning 0 if there are no non-null values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return F.expr(f"CAST(coalesce(sum({value}){filter_clause}, 0) AS {as_type})")


def tally(count: str, where: str | None = None) -> Column:
    """Sum pre-aggregated counts as a bigint. See :func:`total`."""
    return total(count, where, "bigint")


def count_where(condition: str) -> Column:
    return F.expr(f"count_if({condition})")


def ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio as a double, or null if the denominator is not positive."""
    return F.expr(
        f"IF({denominator} > 0, double({numerator}) / double({denominator}), NULL)"
    )


def growth(this_year: str, last_year: str) -> Column:
    return ratio(f"{this_year} - {last_year}", last_year)


def highest_tier(premium: str) -> Column:
    """Return the lower bound of the premium's highest tier, or null if no tier applies."""
    cases = " ".join(
        f"WHEN {premium} >= {tier} THEN {tier}" for tier in reversed(TIER_FLOORS)
    )
    return F.expr(f"CASE WHEN {premium} > {PREMIUM_LIMIT} THEN NULL {cases} END")
