"""Remove boilerplate lines based on the fraction of a host's pages that contain them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.frames import DOC_KEY, doc_key_columns, save_step, pack_row

_TRIM_CHARS = " \t\v\f\r"


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 3,
    with_counts: bool = False,
) -> DataFrame:
    """Remove boilerplate lines from the ``text`` column of ``docs``.

    A line is boilerplate for a ``host`` if it appears on more than ``max_ratio`` of the host's
    pages and on at least ``min_pages`` pages, which protects small sites. It is removed from all of
    that host's pages. For crawled pages, pass ``host=F.try_parse_url("url", F.lit("HOST"))``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace; blank lines are kept.
    Every row counts as a page, including duplicates and null texts. A null text stays null and has
    no lines. Pages with a null host are left unchanged, and other columns are passed through.
    ``with_counts`` adds ``n_lines`` and ``n_lines_removed``, replacing any existing columns with
    those names.

    Lines are shuffled only as hashes and are pre-aggregated before the shuffle, so hosts can be of
    any size. Texts are joined to their removals on the document key, never on the host.
    """
    pages = docs.select(
        *doc_key_columns("text", host),
        (F.col(host) if isinstance(host, str) else host).alias("host"),
        F.split("text", "\n").alias("lines"),
    ).filter(F.col("host").isNotNull())
    lines = pages.select(
        *DOC_KEY, "host", F.posexplode("lines").alias("position", "content")
    )
    removals = save_step(
        lines.withColumn("line", _hash_line(F.col("content")))
        .join(
            _find_boilerplate_lines(pages, max_ratio, min_pages),
            ["host", "line"],
            "semi",
        )
        .groupBy(DOC_KEY)
        .agg(F.collect_set("position").alias("removed"))
    )

    line_count = F.zeroifnull(F.array_size("lines"))
    positions_to_keep = F.array_except(F.sequence(F.lit(0), line_count - 1), "removed")
    cleaned_text = F.array_join(
        F.transform(positions_to_keep, lambda pos: F.get("lines", pos)), "\n"
    )
    row = F.col("row").withField("text", F.coalesce(cleaned_text, "row.text"))
    if with_counts:
        row = row.withField("n_lines", line_count.cast("long"))
        row = row.withField(
            "n_lines_removed", F.zeroifnull(F.array_size("removed")).cast("long")
        )
    # Removals grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting
    # the texts.
    return (
        docs.select(*doc_key_columns("text", host), pack_row())
        .join(removals.hint("shuffle_hash"), DOC_KEY, "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _hash_line(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    trimmed = F.btrim(line, F.lit(_TRIM_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``host`` and ``line`` hash of each boilerplate line."""
    host_totals = save_step(pages.groupBy("host").agg(F.count("*").alias("host_pages")))
    distinct_hashes = F.array_distinct(F.transform("lines", _hash_line))
    frequent_lines = save_step(
        pages.select("host", F.explode(distinct_hashes).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("line").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    return save_step(
        frequent_lines.join(host_totals, "host")
        .filter(F.col("pages") / F.col("host_pages") > max_ratio)
        .select("host", "line")
    )
