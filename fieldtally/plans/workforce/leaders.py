"""Reports that traverse the reporting hierarchy to any depth, including through former leaders."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.functions.amounts import AMOUNT_TYPE
from fieldtally.operators.hierarchy import find_roots, aggregate_descendants
from fieldtally.operators.production import aggregate_premiums
from fieldtally.sources.tables import Source, scan_table


def leader_chain_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Return each agent's root leader and depth; ``loops`` flags chains that lead into a cycle."""
    roots = find_roots(build_reporting_hierarchy(scan_table(spark, source, "agents")))
    return roots.selectExpr(
        "node AS agntnum",
        "root AS top_leader",
        "int(depth) AS depth",
        "root IS NULL AS loops",
    )


def leader_downline_premium(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate headcount and standard premium over each leader's direct and indirect reports."""
    premiums = aggregate_premiums(
        scan_table(spark, source, "premium_entries"), "agntnum"
    )
    nodes = (
        build_reporting_hierarchy(scan_table(spark, source, "agents"))
        .join(premiums.selectExpr("agntnum AS node", "bzbf"), "node", "left")
        .selectExpr(
            "node",
            "parent",
            "1L AS downline",
            "bigint(leave_day IS NULL) AS serving",
            "coalesce(bzbf, 0) AS bzbf",
        )
    )
    return aggregate_descendants(nodes, ["downline", "serving", "bzbf"]).selectExpr(
        "node AS leader",
        "downline",
        "children AS direct",
        "serving",
        "int(height) AS levels",
        f"CAST(bzbf AS {AMOUNT_TYPE}) AS bzbf",
    )


def build_reporting_hierarchy(agents: DataFrame) -> DataFrame:
    """Return the roster as an adjacency list, with the agent as ``node`` and their leader as ``parent``.

    The parent is the team leader, falling back to the department leader, then to null.
    Self-references and leaders missing from the roster are ignored.
    """
    with_leaders = agents
    for join_key in ("teamnum", "partnum"):
        leader_lookup = agents.selectExpr(
            f"agntnum AS {join_key}", f"agntnum AS listed_{join_key}"
        )
        with_leaders = with_leaders.join(leader_lookup, join_key, "left")
    parent_expr = (
        "coalesce(nullif(listed_teamnum, agntnum), nullif(listed_partnum, agntnum))"
    )
    return with_leaders.selectExpr(
        *agents.columns, "agntnum AS node", f"{parent_expr} AS parent"
    )
