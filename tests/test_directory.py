"""End-to-end tests for building the counts file and directory page from log files."""

from html.parser import HTMLParser

import pytest

from fieldtally import queries
from fieldtally.operators.visits import visit_counts
from fieldtally.plans.portal.directory import COUNTS_SCHEMA
from fieldtally.sources.delimited import read_delimited, read_lines, read_numbered_lines
from tests.support import collect_row_counts

# The log and catalog, including the HTML injection attempts, are synthetic test data.
LOG = """\
gx_a  ##u1##2015-01-01 08:00:00##
gx_a##u2##2015-01-02 08:00:00
gx_a  ##u1##2014-01-01 08:00:00##
gx_infor_b  ##u1##2015-01-01 08:00:00##
bnk_2015  ##u1##2014-01-01 08:00:00##

misc_c  ##u1##2015-01-01 08:00:00##
machine_d' x='机  ##u1##2015-01-01 08:00:00##a\rb 2015
ghost  ##u1##2015-01-01 08:00:00##
"""
CATALOG = """\
gx_infor_b##乙
gx_a##甲##extra
bnk_2015

yb_unused##丙
misc_c##丁
machine_d' x='机##R&D <script>"hosts"
"""


@pytest.fixture
def source(spark, tmp_path) -> dict:
    (tmp_path / "log.txt").write_bytes(LOG.encode())
    (tmp_path / "catalog.txt").write_bytes(CATALOG.encode())
    return {
        "visit_log": read_lines(spark, str(tmp_path / "log.txt")),
        "report_catalog": read_numbered_lines(spark, str(tmp_path / "catalog.txt")),
    }


def test_counts_file_is_overwritten_and_round_trips(spark, source, tmp_path):
    queries.report_visit_counts(spark, source, str(tmp_path), pattern="201[45]")
    result = queries.report_visit_counts(spark, source, str(tmp_path))

    assert sorted(collect_row_counts(result).elements()) == [
        (1, "gx_infor_b", "乙", 1),
        (2, "gx_a", "甲", 2),
        (3, "bnk_2015", "", 1),
        (6, "misc_c", "丁", 1),
        (7, "machine_d' x='机", 'R&D <script>"hosts"', 1),
    ]
    counts_file = tmp_path / "report_counts.txt"
    assert counts_file.read_text(encoding="utf-8").startswith(
        "gx_infor_b##乙##1\ngx_a##甲##2\n"
    )
    written_counts = read_delimited(spark, str(counts_file), COUNTS_SCHEMA)
    assert collect_row_counts(written_counts) == collect_row_counts(result.drop("pos"))
    assert (tmp_path / "log.txt").exists()

    page_from_file = queries.report_index_page(spark, {}, counts_file=str(counts_file))
    assert collect_row_counts(page_from_file) == collect_row_counts(
        queries.report_index_page(spark, source)
    )


def test_pattern_can_be_restricted_to_timestamp_field(source):
    counts = visit_counts(source["visit_log"], "^2014", field=3)
    assert set(collect_row_counts(counts)) == {("gx_a", 1), ("bnk_2015", 1)}


def test_reports_are_ordered_by_keyword_then_catalog_position(spark, source):
    actual = queries.report_directory(spark, source).select(
        "section", "item_pos", "report_id"
    )
    assert actual.collect() == [
        ("个险报表", 1, "gx_infor_b"),
        ("个险报表", 2, "gx_a"),
        ("个险报表", 3, "gx_infor_b"),
        ("银保报表", 1, "bnk_2015"),
        ("信息技术部", 1, "machine_d' x='机"),
    ]


def test_index_page_is_overwritten_and_escapes_html(spark, source, tmp_path):
    site_dir = tmp_path / "site"
    queries.report_index_page(spark, source, str(site_dir))
    rules = {"<空>": ["nothing"], "主机": ["machine"]}
    queries.report_index_page(spark, source, str(site_dir), rules=rules)

    body = (
        (site_dir / "index.html").read_text(encoding="utf-8").partition("<body>\n")[2]
    )
    assert body == (
        "<h1>&lt;空&gt;</h1><ul></ul>\n<h1>主机</h1><ul>\t\t<li><a href='frameset?__report=report/"
        "machine_d%27+x%3D%27%E6%9C%BA.rptdesign' target='_blank'>"
        "R&amp;D &lt;script&gt;&quot;hosts&quot;<em>访问量:1</em></a></li>\n</ul>\n</body>\n</html>\n"
    )
    tags, parser = [], HTMLParser()
    parser.handle_starttag = lambda tag, attributes: tags.append(
        (tag, *dict(attributes))
    )
    parser.feed(body)
    assert set(tags) == {("h1",), ("ul",), ("li",), ("a", "href", "target"), ("em",)}
    assert [file.name for file in site_dir.glob("[!.]*")] == ["index.html"]
