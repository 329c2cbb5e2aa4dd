"""Jobs that build the visit counts file and the directory page from the access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.config import SECTION_RULES, VISIT_PATTERN, SectionRules
from fieldtally.functions.amounts import tally
from fieldtally.operators.directory import (
    catalog_entries,
    categorize_reports,
    order_directory,
    render_sections,
    join_visit_counts,
    assign_report_sections,
)
from fieldtally.operators.visits import visit_counts
from fieldtally.sources.delimited import read_delimited, write_delimited
from fieldtally.sources.files import Folder
from fieldtally.sources.schemas import LONG, TEXT, build_schema
from fieldtally.sources.scratch import materialize, new_scratch_path
from fieldtally.sources.tables import Source, scan_table

COUNTS_FILE_NAME = "report_counts.txt"
COUNTS_SCHEMA = build_schema(report_id=TEXT, title=TEXT, visits=LONG)
PAGE_FILE_NAME = "index.html"

_PAGE_HEADER = """<!DOCTYPE html>
<html lang="zh">
<head>
<meta charset="utf-8">
<title>报表目录</title>
<style>
body { max-width: 60rem; margin: 1rem auto; font-family: sans-serif }
ul { display: flex; flex-wrap: wrap; gap: .5rem 1.5rem; padding: 0; list-style: none }
em { margin-left: .4em; font-size: smaller; color: gray }
</style>
</head>
<body>
"""
_PAGE_FOOTER = "</body>\n</html>\n"


def report_visit_counts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pattern: str = VISIT_PATTERN,
    field: int | None = None,
) -> DataFrame:
    """Count the log lines that match ``pattern`` for each report in the catalog.

    The pattern may match anywhere, or only in the given ``field`` (3 is the timestamp). The result
    overwrites ``report_counts.txt`` in the ``target`` folder, with one ``id##title##visits`` line
    per visited catalog entry, in catalog order.
    """
    report_counts = materialize(_count_report_visits(spark, source, pattern, field))
    staging_path = new_scratch_path(spark, "counts")
    write_delimited(
        report_counts.orderBy("pos").select(COUNTS_SCHEMA.names), staging_path
    )
    _resolve_output_folder(spark, target).replace_from_parts(
        COUNTS_FILE_NAME, Folder(spark, staging_path)
    )
    return report_counts


def report_directory(
    spark: SparkSession,
    source: Source,
    pattern: str = VISIT_PATTERN,
    field: int | None = None,
    rules: SectionRules = SECTION_RULES,
) -> DataFrame:
    """List every visited report under each section keyword it matches, in page order."""
    report_counts = _count_report_visits(spark, source, pattern, field)
    return order_directory(categorize_reports(report_counts, rules))


def report_index_page(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pattern: str = VISIT_PATTERN,
    field: int | None = None,
    rules: SectionRules = SECTION_RULES,
    page_name: str = PAGE_FILE_NAME,
    counts_file: str | None = None,
) -> DataFrame:
    """Publish the directory as one HTML page in the ``target`` folder and return its sections.

    If ``counts_file`` from an earlier run is given, the page is built from it instead of the log.
    """
    if counts_file:
        report_counts = read_delimited(spark, counts_file, COUNTS_SCHEMA, numbered=True)
    else:
        report_counts = _count_report_visits(spark, source, pattern, field)
    sections = materialize(
        render_sections(categorize_reports(report_counts, rules), rules)
    )
    write_report_index(sections, _resolve_output_folder(spark, target), page_name)
    return sections


def write_report_index(
    sections: DataFrame, folder: Folder, page_name: str = PAGE_FILE_NAME
) -> None:
    """Overwrite the page with the rendered sections (one per row), ordered by ``section_pos``."""
    body = "".join(
        html for _, html in sorted(sections.select("section_pos", "html").collect())
    )
    folder.replace_text(page_name, _PAGE_HEADER + body + _PAGE_FOOTER)


def report_catalog_gaps(
    spark: SparkSession,
    source: Source,
    pattern: str = VISIT_PATTERN,
    rules: SectionRules = SECTION_RULES,
) -> DataFrame:
    """Find reports missing from the directory, marked as uncatalogued, unvisited or unlisted."""
    catalog = scan_table(spark, source, "report_catalog")
    catalog_lines = catalog_entries(catalog).selectExpr(
        "report_id", "1 AS catalog_line"
    )
    report_stats = (
        visit_counts(scan_table(spark, source, "visit_log"), pattern)
        .unionByName(catalog_lines, allowMissingColumns=True)
        .unionByName(assign_report_sections(catalog, rules), allowMissingColumns=True)
        .groupBy("report_id")
        .agg(
            tally("visits").alias("visits"),
            F.count("catalog_line").alias("catalog_lines"),
            F.count("section").alias("sections"),
        )
    )
    gap_sql = """
        CASE WHEN catalog_lines = 0 THEN 'uncatalogued'
             WHEN visits = 0 THEN 'unvisited'
             WHEN sections = 0 THEN 'unlisted'
        END"""
    gaps = report_stats.selectExpr(
        "report_id", f"{gap_sql} AS gap", "visits", "catalog_lines"
    )
    return gaps.filter("gap IS NOT NULL")


def _count_report_visits(
    spark: SparkSession, source: Source, pattern: str, field: int | None
) -> DataFrame:
    counts = visit_counts(scan_table(spark, source, "visit_log"), pattern, field)
    return join_visit_counts(scan_table(spark, source, "report_catalog"), counts)


def _resolve_output_folder(spark: SparkSession, target: str | None) -> Folder:
    return Folder(spark, target or new_scratch_path(spark, "portal"))
