"""Column expressions for parsing delimited lines and rendering the report directory's HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldtally.config import FIELD_SEPARATOR

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# The ampersand must come first to avoid double-escaping the other replacements.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}

# Template for a directory list item: the report's portal URL, title and visit count.
_LINK_FORMAT = (
    "\t\t<li><a href='frameset?__report=report/%s.rptdesign' target='_blank'>"
    "%s<em>访问量:%s</em></a></li>\n"
)


def extract_first_field(line: Column | str, separator: str = FIELD_SEPARATOR) -> Column:
    """Return the text before the first separator, or the whole line if it has none."""
    return F.substring_index(line, separator, 1)


def extract_remaining_fields(
    line: Column | str, separator: str = FIELD_SEPARATOR
) -> Column:
    """Return the text after the first separator, or null if the line has none.

    Extracting fields one at a time uses a plain byte search, whereas ``split`` compiles a regular
    expression for every line.
    """
    position = F.instr(line, separator)
    return F.when(position > 0, F.substr(line, position + len(separator)))


def extract_report_id(line: Column | str) -> Column:
    """Return the first field without trailing spaces, preserving case, leading spaces and tabs."""
    return F.rtrim(extract_first_field(line))


def parse_strict_timestamp(column_name: str) -> Column:
    """Parse a timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``; return null otherwise."""
    column = F.col(column_name)
    return F.when(column.rlike(_TIMESTAMP_PATTERN), column.try_cast("timestamp_ntz"))


def escape_html(column_name: str) -> Column:
    escaped = F.col(column_name)
    for character, entity in _HTML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped


def render_report_link(report_id: str, title: str, visits: str) -> Column:
    """Render a report link as a list item, escaping the id and title to prevent HTML injection."""
    return F.format_string(
        _LINK_FORMAT, F.url_encode(report_id), escape_html(title), visits
    )
