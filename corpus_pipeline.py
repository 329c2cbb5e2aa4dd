"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage consumes the previous stage's output. Results are materialised in the shared directory
and read back to avoid recomputation. All stages except the last preserve their input columns.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm import byte_bpe
from fieldtally.llm.decontamination import drop_contaminated
from fieldtally.llm.frames import save_step, spread, text_to_bytes
from fieldtally.llm.language_id import fit_language_model, keep_languages
from fieldtally.llm.line_dedup import remove_boilerplate
from fieldtally.llm.reports import BYTE_RANKS, MULTILINGUAL_RANKS, read_table
from fieldtally.llm.simhash import drop_near_duplicates
from fieldtally.llm.vocabulary import resolve_tokenizer_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and filter at a score threshold of 0.5.

    Drops texts that are null or contain no letters, and drops all rows if none has a ``lang``.
    A row's own ``lang`` may be null. Duplicate rows get the same result.
    """
    model = fit_language_model(docs, resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return keep_languages(docs, model, min_score=0.5)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute ``n_chars``.

    No rows are dropped. The text is unchanged if it is null or the row has no source.
    """
    cleaned_df = remove_boilerplate(docs, host="source")
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Texts that are null or have no words form one group.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a passage from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and a round-trip check for each document.

    Null text is encoded as an empty string.
    """
    bpe_col = byte_bpe.encode_and_decode(
        "text", resolve_tokenizer_path(BYTE_RANKS), packed=False
    )
    encoded_df = spread(docs).select("doc_id", "text", bpe_col.alias("coded"))
    return encoded_df.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.col("coded.ids").alias("token_ids"),
        (F.col("coded.decoded") == text_to_bytes()).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir))
    return docs
