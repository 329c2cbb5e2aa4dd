"""Reference implementations of the queries in plain DuckDB SQL.

The ``.sql`` files live next to the code they describe and assume its default parameters. They are
written for readability, using full joins and recursion where the Spark code does not, which makes
them an independent check. A ``${name}`` placeholder refers to the result of ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def plain_sql(name: str) -> str:
    """Return the named query as a self-contained SQL statement over the source tables."""
    return expand_sql_placeholders(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_placeholders(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the corresponding subquery."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{plain_sql(match[1])})", sql)
