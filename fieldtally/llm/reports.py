"""Run each operator on a folder of tables and report per-row results, with digests replacing text.

The folder contains ``documents.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``.
Vocabulary files are loaded from ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm import byte_bpe
from fieldtally.llm.decontamination import find_contamination
from fieldtally.llm.embedding_dedup import cluster_embeddings
from fieldtally.llm.frames import spread
from fieldtally.llm.language_id import fit_language_model, identify_languages
from fieldtally.llm.line_dedup import remove_boilerplate
from fieldtally.llm.lm_scoring import score_corpus
from fieldtally.llm.simhash import cluster_by_simhash
from fieldtally.llm.substring_dedup import remove_repeated_passages
from fieldtally.llm.suffix_dedup import remove_repeated_bytes
from fieldtally.llm.token_files import TokenFormat, read_token_files, write_token_files
from fieldtally.llm.vocabulary import count_ids, resolve_tokenizer_path
from fieldtally.sources.scratch import new_scratch_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link and cluster embeddings within each label at a cosine similarity threshold of 0.93."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"), min_cosine=0.93)


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's fluency using leave-one-out trigram counts."""
    return score_corpus(read_table(spark, folder), order=3, backoff=0.4)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and report per-document statistics."""
    return remove_repeated_bytes(read_table(spark, folder), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and cluster (Hamming distance up to 4)."""
    clusters = cluster_by_simhash(read_table(spark, folder), shingle_words=4, radius=4)
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_languages(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` to evaluate accuracy."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, folder).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    ranks_path = resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    model = fit_language_model(docs.filter("NOT held_out"), ranks_path)
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of 20+ words, keeping the first, and report per-document statistics."""
    return remove_repeated_passages(read_table(spark, folder), min_words=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated with benchmark text and list the matching item IDs."""
    contamination = find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_matches"),
        F.array_distinct("matches.item_id").alias("item_ids"),
        F.array_min("matches.edits").alias("fewest_edits"),
    )


def token_file_contents(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to token files, then read back each document's offset and checksum."""
    target = target or new_scratch_path(spark, "tokens")
    token_format = TokenFormat(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=1, by_word=True
    )
    write_token_files(read_table(spark, folder), target, token_format)
    return read_token_files(spark, target).select(
        "doc_id",
        "start",
        count_ids().alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with per-source boilerplate lines removed."""
    pages = read_table(spark, folder).select("doc_id", "source", "text")
    cleaned = remove_boilerplate(pages, host="source", with_counts=True)
    return cleaned.select("doc_id", "n_lines", "n_lines_removed", "text")


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    round_trip = byte_bpe.encode_and_decode(
        "text", resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    )
    encoded = spread(read_table(spark, folder)).select(
        "doc_id", round_trip.alias("coded")
    )
    return encoded.select(
        "doc_id",
        count_ids("coded.ids").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
