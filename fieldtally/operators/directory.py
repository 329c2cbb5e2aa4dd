"""Build the report directory sections from the report catalog and visit counts.

The catalog is maintained manually, so all DataFrames here are small once the log is aggregated.
"""

import html

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.config import FIELD_SEPARATOR, SECTION_RULES, SectionRules
from fieldtally.functions.literals import explode_records
from fieldtally.functions.text import (
    extract_first_field,
    extract_remaining_fields,
    extract_report_id,
    render_report_link,
)


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """Parse catalog lines into ``pos``, ``report_id`` and ``title`` (empty if missing)."""
    title = F.coalesce(extract_first_field(extract_remaining_fields("line")), F.lit(""))
    return catalog.select(
        "pos", extract_report_id("line").alias("report_id"), title.alias("title")
    )


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Deduplicate by ``report_id``, keeping the ``pos`` and ``title`` of the first catalog line."""
    by_report = catalog_entries(catalog).groupBy("report_id")
    return by_report.agg(
        F.min("pos").alias("pos"), F.min_by("title", "pos").alias("title")
    )


def join_visit_counts(catalog: DataFrame, visit_counts: DataFrame) -> DataFrame:
    """Join each catalog line to its report's ``visits``, dropping unvisited reports."""
    visited = catalog_entries(catalog).join(visit_counts, "report_id")
    return visited.select("pos", "report_id", "title", "visits")


def match_keywords(reports: DataFrame, text: Column, rules: SectionRules) -> DataFrame:
    """Return one row per report and keyword found in ``text``.

    ``section_pos`` and ``keyword_pos`` are 1-based positions in ``rules``.
    """
    keywords = (
        {"section_pos": s, "section": section, "keyword_pos": k, "keyword": keyword}
        for s, (section, section_keywords) in enumerate(rules.items(), start=1)
        for k, keyword in enumerate(section_keywords, start=1)
    )
    schema = "section_pos int, section string, keyword_pos int, keyword string"
    return reports.select(explode_records(keywords, schema), "*").filter(
        text.contains(F.col("keyword"))
    )


def categorize_reports(
    reports: DataFrame, rules: SectionRules = SECTION_RULES
) -> DataFrame:
    """Match each report to every keyword found in its id, title or visit count."""
    search_text = F.concat_ws(FIELD_SEPARATOR, "report_id", "title", "visits")
    return match_keywords(reports, search_text, rules)


def assign_report_sections(
    catalog: DataFrame, rules: SectionRules = SECTION_RULES
) -> DataFrame:
    """Return distinct (``report_id``, ``section``) pairs from keywords in the id or any title."""
    search_text = F.concat_ws(FIELD_SEPARATOR, "report_id", "title")
    matched = match_keywords(catalog_entries(catalog), search_text, rules)
    return matched.select("report_id", "section").distinct()


def order_directory(entries: DataFrame) -> DataFrame:
    """Sort categorized reports for display by section, keyword and catalog line."""
    item_pos = F.row_number().over(
        Window.partitionBy("section_pos").orderBy("keyword_pos", "pos")
    )
    position_cols = (
        "section_pos",
        "section",
        "keyword_pos",
        "keyword",
        item_pos.alias("item_pos"),
    )
    numbered = entries.select(*position_cols, "pos", "report_id", "title", "visits")
    return numbered.orderBy("section_pos", "item_pos")


def render_sections(
    entries: DataFrame, rules: SectionRules = SECTION_RULES
) -> DataFrame:
    """Render each section's ``html`` and count its ``links``; empty sections keep their heading."""
    headings = (
        {
            "section_pos": s,
            "section": section,
            "opening": f"<h1>{html.escape(section)}</h1><ul>",
        }
        for s, section in enumerate(rules, start=1)
    )
    sections = entries.sparkSession.range(1, numPartitions=1).select(
        explode_records(headings, "section_pos int, section string, opening string")
    )
    section_links = (
        entries.withColumn("link", render_report_link("report_id", "title", "visits"))
        .groupBy("section_pos")
        .agg(
            F.count("*").alias("links"),
            F.expr("listagg(link) WITHIN GROUP (ORDER BY keyword_pos, pos) AS items"),
        )
    )
    return sections.join(section_links, "section_pos", "left").selectExpr(
        "section_pos",
        "section",
        "coalesce(links, 0) AS links",
        r"concat(opening, coalesce(items, ''), '</ul>\n') AS html",
    )
