"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007).

The model consists of one count table per order, partitioned by 64-bit n-gram hash. Documents are
exploded into n-grams, which are joined to the count table partition by partition. The counts are
then shuffled back to their documents and aggregated into a score. The model is never collected
into a single process.

Each intermediate row holds arrays with all the data for one (document block, partition) pair.
N-grams are deduplicated within each block, so frequent words do not cause skew. The join returns
only the counts, in lookup order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fieldtally.llm.arrays import (
    GOLDEN_RATIO_64,
    build_list_array,
    get_byte_view,
    list_lengths,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_words,
)
from fieldtally.llm.frames import (
    compute_partition_count,
    save_step,
    rebatch_by_bytes,
    spread,
    total,
    sanitize_utf8,
)

BLOCK_BYTES = 2 << 20
PARTITION_NGRAMS = 400_000

# Joined counts are shuffled as one byte each. This sentinel marks a count stored in `large`.
_LARGE_COUNT_MARKER = 255


@dataclass(frozen=True)
class NgramCounts:
    """One count table per order (from 1): sorted ``ngrams`` and ``counts`` by ``partition``."""

    tables: list[DataFrame]
    partitions: int
    words: int


def count_ngrams(
    docs: DataFrame,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    partition_ngrams: int = PARTITION_NGRAMS,
) -> NgramCounts:
    """Count all n-grams in ``docs`` to build a model for ``score_documents``."""
    blocks = _group_into_blocks(docs, block_bytes)
    corpus_words = total(blocks, "words")
    num_partitions = _choose_partition_count(blocks, corpus_words, partition_ngrams)
    tables = [
        _aggregate_ngram_counts(_explode_ngrams(blocks, n, num_partitions), 1)
        for n in range(1, order + 1)
    ]
    return NgramCounts(list(map(save_step, tables)), num_partitions, corpus_words)


def score_documents(
    docs: DataFrame,
    model: NgramCounts,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document against ``model``.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_backoffs``, ``log_score`` and
    ``perplexity``.

    Text is lowercased and split on ASCII whitespace; n-grams do not cross document boundaries. A
    word's score is the count of the longest observed n-gram ending at that word divided by the
    count of its context, multiplied by ``backoff`` for each order below the highest available at
    that position. The context of a unigram is the whole corpus of N words. An out-of-vocabulary
    word backs off once more, to 1 / (N + 1). ``log_score`` sums the natural logs of word scores.

    Null or empty text has zero words, a ``log_score`` of 0 and a null ``perplexity``. Each row is
    treated as a separate document, even if its ID is null or duplicated.
    """
    blocks = _group_into_blocks(docs, block_bytes)
    joined_counts = [
        _join_ngram_counts(_explode_ngrams(blocks, n, model.partitions), table)
        for n, table in enumerate(model.tables, 1)
    ]
    return _sum_scores(blocks, joined_counts, model.words, backoff, leave_out=False)


def score_corpus(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
    partition_ngrams: int = PARTITION_NGRAMS,
) -> DataFrame:
    """Score each document as in ``score_documents``, using leave-one-out counts from ``docs``.

    If a document's own n-grams were counted, it would never back off and low-quality text would
    score as fluent. Duplicate documents and rows still contribute to each other's counts.
    ``block_bytes`` and ``partition_ngrams`` control task size and do not affect the result.
    """
    blocks = _group_into_blocks(docs, block_bytes)
    corpus_words = total(blocks, "words")
    num_partitions = _choose_partition_count(blocks, corpus_words, partition_ngrams)
    joined_counts = []
    for n in range(order, 0, -1):
        # The aggregation and join share one shuffle. Singleton n-grams can be pruned because they
        # appear in no other row.
        ngrams = _explode_ngrams(blocks, n, num_partitions)
        joined_counts.insert(
            0, _join_ngram_counts(ngrams, _aggregate_ngram_counts(ngrams, min_count=2))
        )
    return _sum_scores(blocks, joined_counts, corpus_words, backoff, leave_out=True)


def _choose_partition_count(
    blocks: DataFrame, corpus_words: int, partition_ngrams: int
) -> int:
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, compute_partition_count(corpus_words, partition_ngrams))


def _group_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per ``block`` with ``doc_ids``, lowercased ``texts`` and a ``words`` count."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", block_bytes):
            yield pa.record_batch(
                {
                    "doc_ids": build_list_array(batch["doc_id"], [len(batch)]),
                    "texts": build_list_array(
                        pc.utf8_lower(batch["text"]), [len(batch)]
                    ),
                    "words": [list_lengths(split_words(batch["text"])).sum()],
                }
            )

    texts = spread(docs).select(
        F.col("doc_id").cast("long"), sanitize_utf8().alias("text")
    )
    blocks = texts.mapInArrow(
        build_blocks, "doc_ids array<long>, texts array<string>, words long"
    )
    return save_step(blocks.withColumn("block", F.monotonically_increasing_id()))


class _BlockWords:
    """A tokenized block that produces consistent n-gram hashes across pipeline stages."""

    def __init__(self, texts: pa.Array):
        word_lists = split_words(texts)
        words = word_lists.flatten().dictionary_encode()
        vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        self._hashes = hashes[words.indices.to_numpy()]
        self.lengths = list_lengths(word_lists)
        self.positions = concat_ranges(np.zeros_like(self.lengths), self.lengths)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-word index and the hash of each n-gram."""
        ends = np.flatnonzero(self.positions >= n - 1)
        hashes = self._hashes[ends]
        for lag in range(1, n):
            hashes = (hashes ^ hashes >> 29) * GOLDEN_RATIO_64 + self._hashes[
                ends - lag
            ]
        return ends, hashes.view(np.int64)


def _explode_ngrams(blocks: DataFrame, n: int, num_partitions: int) -> DataFrame:
    """Return sorted distinct ``ngrams`` and their ``counts`` per ``block`` and ``partition``."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, texts in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            hashes = np.sort(_BlockWords(texts.values).ngrams(n)[1])
            run_starts, counts = find_runs(hashes)
            # Range-partition by hash so that reading partitions in order preserves the sort order.
            partition_ids = (
                (hashes[run_starts] >> 33) + (1 << 30)
            ) * num_partitions >> 31
            partition_starts, partition_sizes = find_runs(partition_ids)
            yield pa.record_batch(
                {
                    "partition": partition_ids[partition_starts],
                    "block": pa.repeat(block_id, len(partition_starts)),
                    "ngrams": build_list_array(hashes[run_starts], partition_sizes),
                    "counts": build_list_array(
                        counts.astype(np.int32), partition_sizes
                    ),
                }
            )

    schema = "partition long, block long, ngrams array<long>, counts array<int>"
    return (
        blocks.select("block", "texts")
        .mapInArrow(explode_blocks, schema)
        .repartition("partition")
    )


def _aggregate_ngram_counts(ngrams: DataFrame, min_count: int) -> DataFrame:
    def sum_counts(rows: pa.Table) -> pa.Table:
        hashes = flatten_lists(rows["ngrams"])
        sort_order = np.argsort(hashes)
        run_starts, _ = find_runs(hashes[sort_order])
        counts = np.add.reduceat(
            flatten_lists(rows["counts"])[sort_order], run_starts, dtype=np.int64
        )
        frequent = np.flatnonzero(counts >= min_count)
        return pa.table(
            {
                "partition": rows["partition"][:1],
                "ngrams": build_list_array(
                    hashes[sort_order[run_starts[frequent]]], [len(frequent)]
                ),
                "counts": build_list_array(counts[frequent], [len(frequent)]),
            }
        )

    schema = "partition long, ngrams array<long>, counts array<long>"
    return ngrams.groupBy("partition").applyInArrow(sum_counts, schema)


def _join_ngram_counts(ngrams: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left join counts per ``block`` and ``partition``, using 0 for unmatched n-grams."""

    def look_up_counts(queries: pa.Table, lookup: pa.Table) -> pa.Table:
        query_hashes = flatten_lists(queries["ngrams"])
        lookup_hashes = flatten_lists(lookup["ngrams"])
        counts = np.zeros(len(query_hashes), np.int64)
        if len(lookup_hashes):
            idx = np.minimum(
                np.searchsorted(lookup_hashes, query_hashes), len(lookup_hashes) - 1
            )
            counts = flatten_lists(lookup["counts"])[idx] * (
                lookup_hashes[idx] == query_hashes
            )
        packed = _pack_counts(counts, list_lengths(queries["ngrams"]))
        return pa.table(
            {"block": queries["block"], "partition": queries["partition"], **packed}
        )

    cogrouped = ngrams.groupBy("partition").cogroup(count_table.groupBy("partition"))
    schema = "block long, partition long, small binary, large array<long>"
    return save_step(cogrouped.applyInArrow(look_up_counts, schema))


def _pack_counts(counts: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array]:
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    is_large = counts >= _LARGE_COUNT_MARKER
    buffers = map(
        pa.py_buffer,
        (offsets, np.minimum(counts, _LARGE_COUNT_MARKER).astype(np.uint8)),
    )
    return {
        "small": pa.Array.from_buffers(pa.binary(), len(lengths), [None, *buffers]),
        "large": build_list_array(
            counts[is_large], np.diff(lengths_to_offsets(is_large)[offsets])
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = get_byte_view(rows["small"].combine_chunks()).astype(np.int64)
    counts[counts == _LARGE_COUNT_MARKER] = flatten_lists(rows["large"])
    return counts


def _sum_scores(
    blocks: DataFrame,
    answers: list[DataFrame],
    corpus_words: int,
    backoff: float,
    leave_out: bool,
) -> DataFrame:
    score_block = partial(
        _score_block,
        order=len(answers),
        corpus_words=corpus_words,
        backoff=backoff,
        leave_out=leave_out,
    )
    counts_by_order = (df.withColumn("n", F.lit(n)) for n, df in enumerate(answers, 1))
    schema = "doc_id long, n_words long, n_backoffs long, log_score double"
    return (
        blocks.groupBy("block")
        .cogroup(reduce(DataFrame.unionByName, counts_by_order).groupBy("block"))
        .applyInArrow(lambda block, counts: score_block(block, counts), schema)
        .withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))
    )


def _score_block(
    block: pa.Table,
    answers: pa.Table,
    order: int,
    corpus_words: int,
    backoff: float,
    leave_out: bool,
) -> pa.Table:
    words = _BlockWords(block["texts"][0].values)
    doc_indices = np.repeat(np.arange(len(words.lengths)), words.lengths)
    context_counts = corpus_words - leave_out * words.lengths[doc_indices]
    ratios = 1 / (context_counts + 1)
    matched_orders = np.zeros(len(doc_indices), np.int64)
    for n in range(1, order + 1):
        packed_counts = answers.filter(pc.equal(answers["n"], n)).sort_by("partition")
        ends, hashes = words.ngrams(n)
        sort_order = np.argsort(hashes, kind="stable")
        ends = ends[sort_order]
        hashes = hashes[sort_order]
        ngram_counts = np.repeat(_unpack_counts(packed_counts), find_runs(hashes)[1])
        if leave_out:
            in_doc_counts = find_runs(hashes, doc_indices[ends])[1]
            ngram_counts = np.maximum(
                ngram_counts - np.repeat(in_doc_counts, in_doc_counts), 0
            )
        counts = np.zeros(len(doc_indices), np.int64)
        counts[ends] = ngram_counts
        seen = np.flatnonzero(counts)
        ratios[seen], matched_orders[seen] = (
            counts[seen] / np.maximum(context_counts[seen], 1),
            n,
        )
        context_counts = np.roll(counts, 1)

    backoff_steps = np.minimum(words.positions + 1, order) - matched_orders
    sum_by_doc = partial(np.bincount, doc_indices, minlength=len(words.lengths))
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": words.lengths,
            "n_backoffs": sum_by_doc(backoff_steps).astype(np.int64),
            "log_score": sum_by_doc(
                np.log(ratios) + backoff_steps * np.log(backoff)
            ).astype(float),
        }
    )
