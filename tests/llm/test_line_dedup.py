from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldtally.llm import reports
from fieldtally.llm.line_dedup import remove_boilerplate
from tests.llm.support import EDGE_CASE_TEXTS, assert_matches_sql, documents
from tests.support import collect_row_counts

pytestmark = pytest.mark.side_by_side


def test_removes_lines_only_from_hosts_where_they_exceed_max_ratio(spark):
    expected_by_page = {
        (1, "menu\nhalf\n\nown\nown\nown\nown\n menu\r", "a"): (
            "half\n\nown\nown\nown\nown",
            8,
            2,
        ),
        (2, "half\n\nmenu\n", "a"): ("half\n\n", 4, 1),
        (2, "menu", "a"): ("", 1, 1),
        (None, "half\n\nMenu\nmenu", "a"): ("half\n\nMenu", 4, 1),
        (5, None, "a"): (None, 0, 0),
        (6, "", "a"): ("", 1, 0),
        (7, "menu\nsmall site", "b"): ("menu\nsmall site", 2, 0),
        (8, "menu", "b"): ("menu", 1, 0),
        **{(n, "menu", None): ("menu", 1, 0) for n in range(9, 13)},
    }
    docs = documents(spark, list(expected_by_page), "source")
    actual = remove_boilerplate(docs, max_ratio=0.5, with_counts=True)
    actual = actual.select("doc_id", "text", "n_lines", "n_lines_removed")
    assert collect_row_counts(actual) == Counter(
        (page[0], *expected) for page, expected in expected_by_page.items()
    )


def test_handles_url_hosts_duplicate_rows_and_long_pages(spark):
    # The URLs are synthetic test data.
    long_text = "\n".join(f"line {number}" for number in range(50_000))
    rows = [(1, "foot", "http://a.example/1")] * 2 + [
        (2, f"{long_text}\nfoot", "http://a.example/2")
    ]
    unchanged_rows = [
        (3, "foot", "no address"),
        *((4, text, "http://b.example") for text in EDGE_CASE_TEXTS),
    ]
    docs = documents(spark, rows + unchanged_rows, "url")
    actual = remove_boilerplate(docs, host=F.try_parse_url("url", F.lit("HOST")))
    assert actual.dtypes == docs.dtypes
    expected = [(1, ""), (1, ""), (2, long_text), *(row[:2] for row in unchanged_rows)]
    assert collect_row_counts(actual.select("doc_id", "text")) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [], "source")).count() == 0


def test_report_matches_reference_sql(spark, sample):
    assert_matches_sql(
        reports.boilerplate_lines(spark, str(sample)), "boilerplate_lines", sample
    )
