"""Language identification with one unigram model per language over a fixed vocabulary.

A text's likelihood is the sum over all its segmentations into subword pieces (Kudo, 2018), computed
with the forward algorithm. Pieces never span whitespace, so the sum factorizes over words, and each
distinct word is scored once per batch. Piece probabilities are learned by expectation-maximization
(EM); the vocabulary itself is never changed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.arrays import list_lengths, split_words
from fieldtally.llm.frames import (
    save_step,
    rebatch_by_bytes,
    spread,
    text_udf,
    sanitize_utf8,
    pack_row,
)
from fieldtally.llm.segmentation import (
    SegmentationLattice,
    PieceTrie,
    compute_word_log_likelihoods,
)
from fieldtally.llm.vocabulary import read_ranks

UNDETERMINED = "und"
# Limits model size, since every task holds one probability per language and piece.
MAX_LANGUAGES = 256

# Smoothing weights for the distribution pooled over all languages and the uniform distribution.
_POOLED, _UNIFORM = 0.02, 0.001
# Target size of one lattice, in word bytes times number of languages.
_LATTICE_CELLS = 1 << 19
# Target size of one scoring batch, in text bytes times number of languages.
_BATCH_CELLS = 24 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray
    trie: PieceTrie

    def predict(self, text_col: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred`` (the whole text's most probable language) and ``score``.

        ``score`` is that language's mean per-word probability over words containing a letter. It is
        low for mixed-language or noisy text, whereas the whole-text probability is nearly always 1.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        model has no languages. Ties go to the language whose name sorts first.
        """
        batch_bytes = _BATCH_CELLS // max(4, len(self.languages))
        return_type = "struct<lang_pred: string, score: double>"
        return text_udf(self._predict, return_type, batch_bytes)(
            sanitize_utf8(text_col)
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        language_idx = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        if self.languages:
            language_idx, scores = self._classify(texts)
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(language_idx), scores], ["lang_pred", "score"]
        )

    def _classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language index (``len(self.languages)`` if undetermined) and score."""
        words, word_idx, word_counts = _words(texts)
        text_idx = np.repeat(np.arange(len(texts)), word_counts)

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    np.bincount(text_idx, row[word_idx], len(texts))
                    for row in word_values
                ]
            )

        lattice_bytes = _LATTICE_CELLS // max(4, len(self.languages))
        log_likelihoods = compute_word_log_likelihoods(
            words, self.trie, self.log_probs, lattice_bytes
        )
        language_idx = (sum_by_text(log_likelihoods) + self.log_priors[:, None]).argmax(
            axis=0
        )

        has_letter = pc.match_substring_regex(words, r"\pL").to_numpy(
            zero_copy_only=False
        )
        likelihood_ratios = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        prob_sums = sum_by_text(
            likelihood_ratios / likelihood_ratios.sum(axis=0) * has_letter
        )
        total_mass = prob_sums.sum(axis=0)
        scores = prob_sums[language_idx, np.arange(len(texts))] / np.where(
            total_mass > 0, total_mass, 1
        )
        return np.where(total_mass > 0, language_idx, len(self.languages)), scores


def fit_language_model(
    docs: DataFrame,
    rank_file: Path | str,
    docs_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using the tokens of a ``.tiktoken`` file as pieces.

    Rows with a null in either column are dropped. Each language is fitted on a deduplicated,
    hash-based sample of about ``docs_per_language`` whole texts. Priors are estimated from all
    labeled rows.
    """
    trie = PieceTrie(list(read_ranks(rank_file)))
    labeled_df = docs.select(
        F.col("lang").cast("string").alias("lang"), "text"
    ).dropna()
    doc_counts = dict(
        sorted(labeled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    log_probs = np.full((len(doc_counts), trie.size), -np.log(trie.size))
    if doc_counts:
        word_counts = _sample_words(labeled_df, doc_counts, docs_per_language)
        for _ in range(iterations):
            log_probs = _run_em_step(word_counts, trie, log_probs)
    return LanguageModel(list(doc_counts), log_priors, log_probs, trie)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, replacing any existing columns with those names.

    Each row is classified independently using only ``text``; see ``LanguageModel.predict``.
    """
    input_df = spread(docs).drop("lang_pred", "score")
    return input_df.select(pack_row(), model.predict().alias("found")).select(
        "row.*", "found.*"
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model. Rows are returned unchanged.
    """
    is_allowed = F.col("found.lang_pred").isin(
        model.languages if languages is None else languages
    )
    return (
        spread(docs)
        .select(pack_row(), model.predict().alias("found"))
        .filter(is_allowed & (F.col("found.score") >= min_score))
        .select("row.*")
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into lowercase words and dictionary-encode them.

    Return the distinct words, the dictionary index of each occurrence, and each text's word count.
    Words are prefixed with a space, which marks the start of a word in the vocabulary.
    """
    word_lists = split_words(pc.utf8_lower(texts.cast(pa.string())))
    encoded_words = word_lists.flatten().dictionary_encode()
    prefixed_words = pc.binary_join_element_wise("", encoded_words.dictionary, " ")
    return prefixed_words, encoded_words.indices.to_numpy(), list_lengths(word_lists)


def _sample_words(
    labeled_df: DataFrame, doc_counts: dict[str, int], docs_per_language: int
) -> DataFrame:
    """Sample texts per language and return the ``count`` of each ``word`` by ``language`` index."""
    indexed_df = labeled_df.select(
        (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1)
        .cast("int")
        .alias("language"),
        "text",
    )
    hash_bucket = F.pmod(
        F.xxhash64("text"), F.get(F.lit(list(doc_counts.values())), "language")
    )
    # Training holds a word's entire lattice in memory, so split very long words into several.
    split_text = F.regexp_replace(sanitize_utf8(), r"\S{1000}", "$0 ")
    sample = (
        indexed_df.filter(hash_bucket < docs_per_language)
        .distinct()
        .withColumn("text", split_text)
    )
    partial_counts = sample.mapInArrow(
        _count_words, "language long, word string, count long"
    )
    return save_step(
        partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(
        rebatch_by_bytes(batches, "text", 8 << 20)
    ):
        words, word_idx, _ = _words(batch["text"])
        columns = [np.full(len(words), language), words, np.bincount(word_idx)]
        yield pa.record_batch(columns, ["language", "word", "count"])


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], trie: PieceTrie, log_probs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros_like(log_probs)
    for language, batch in _split_by_language(
        rebatch_by_bytes(batches, "word", _LATTICE_CELLS)
    ):
        lattice = SegmentationLattice(batch["word"], trie)
        word_counts = batch["count"].to_numpy()
        expected_counts[language] += lattice.expected_counts(
            log_probs[language], word_counts
        )
    flat_idx = np.flatnonzero(expected_counts)
    yield pa.record_batch(
        {"cell": flat_idx, "expected": expected_counts.flat[flat_idx]}
    )


def _run_em_step(
    word_counts: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Run one EM iteration and return the updated, smoothed log probabilities."""
    e_step = partial(_compute_expected_counts, trie=trie, log_probs=log_probs)
    sums = (
        word_counts.mapInArrow(e_step, "cell long, expected double")
        .groupBy("cell")
        .sum("expected")
    )
    flat_idx, expected_counts = (column.to_numpy() for column in sums.toArrow().columns)
    counts = np.zeros_like(log_probs)
    counts.flat[flat_idx] = expected_counts
    unsmoothed_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothing = _POOLED * unsmoothed_probs.mean(axis=0) + _UNIFORM / trie.size
    return np.log((1 - _POOLED - _UNIFORM) * unsmoothed_probs + smoothing)
