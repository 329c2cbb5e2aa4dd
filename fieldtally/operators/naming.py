"""Look up display names for branch, area, department and team codes.

Names are joined after aggregation, when each team is a single row. There are no broadcast hints:
Spark broadcasts a lookup if its measured size allows, and otherwise shuffles and splits hot keys.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.config import (
    DEPARTMENT_SUFFIX,
    NO_LEADER_DEPARTMENT,
    NO_LEADER_TEAM,
    TEAM_SUFFIX,
)

PLACEHOLDERS = {"partname": NO_LEADER_DEPARTMENT, "teamname": NO_LEADER_TEAM}


class DuplicateCodeError(ValueError):
    """A lookup table has a duplicate join key, which would fan out rows and inflate metrics."""


def require_unique_codes(**lookups: DataFrame) -> None:
    """Raise if a lookup has duplicate non-null keys. Each keyword names its lookup's key column."""
    codes = (
        lookup.selectExpr(f"'{column}' AS kind", f"{column} AS code")
        for column, lookup in lookups.items()
    )
    by_code = (
        reduce(DataFrame.union, codes)
        .filter("code IS NOT NULL")
        .groupBy("kind", "code")
    )
    duplicates = by_code.count().filter("count > 1").limit(1).collect()
    if duplicates:
        kind, code, count = duplicates[0]
        raise DuplicateCodeError(f"{kind} {code!r} is listed {count} times")


def branch_name(df: DataFrame, branches: DataFrame) -> DataFrame:
    """Add ``branch_name``, which is null for an unknown code."""
    names = branches.selectExpr("branch", "trim(branch_name) AS branch_name")
    return df.join(names, "branch", "left")


def area_name(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``area_name``, which is null for an unknown code."""
    return df.join(
        areas.selectExpr("aracde", "trim(area_name) AS area_name"), "aracde", "left"
    )


def add_leader_names(df: DataFrame, agents: DataFrame) -> DataFrame:
    """Add ``partname`` and ``teamname``: the leader's name plus a suffix, or null if unknown."""
    for join_key, name, suffix in (
        ("partnum", "partname", DEPARTMENT_SUFFIX),
        ("teamnum", "teamname", TEAM_SUFFIX),
    ):
        leaders = agents.selectExpr(
            f"agntnum AS {join_key}", f"trim(agntname) AS {name}"
        )
        df = df.join(leaders, join_key, "left").withColumn(
            name, F.concat(name, F.lit(suffix))
        )
    return df


def resolve_location_names(
    df: DataFrame, branches: DataFrame, areas: DataFrame
) -> DataFrame:
    """Replace the codes in ``branch`` and ``aracde`` with display names to match the KPI table."""
    with_names = area_name(branch_name(df, branches), areas).drop("branch", "aracde")
    return with_names.withColumnsRenamed(
        {"branch_name": "branch", "area_name": "aracde"}
    )


def add_display_names(
    teams: DataFrame, agents: DataFrame, branches: DataFrame, areas: DataFrame
) -> DataFrame:
    """Add all four display names, using placeholders for units without a known leader."""
    with_locations = area_name(branch_name(teams, branches), areas)
    return add_leader_names(with_locations, agents).fillna(PLACEHOLDERS)
