"""Test byte- and word-level substring deduplication against brute-force sliding-window counts."""

import random
from collections import Counter
from hashlib import sha256
from itertools import compress

import numpy as np
import pytest

from fieldtally.llm import reports
from fieldtally.llm.substring_dedup import remove_repeated_passages
from fieldtally.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_row_counts

pytestmark = pytest.mark.side_by_side


def reference_remove_repeated_bytes(rows: list[tuple], window_size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                removal_mask[start : start + window_size] = True
        n_spans = np.count_nonzero(np.diff(removal_mask.astype(int), prepend=0) == 1)
        results.append(
            (
                doc_id,
                len(text),
                removal_mask.sum(),
                n_spans,
                bytes(compress(text, ~removal_mask)),
            )
        )
    return results


def reference_keep_first_occurrences(
    rows: list[tuple], window_size: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = (text or "").encode().split()
        removal_mask = np.zeros(len(words), bool)
        for start in range(len(words) - window_size + 1):
            window = b" ".join(words[start : start + window_size])
            if window in seen:
                removal_mask[start : start + window_size] = True
            seen.add(window)
        results.append(
            (
                doc_id,
                len(words),
                removal_mask.sum(),
                b" ".join(compress(words, ~removal_mask)).decode(),
            )
        )
    return results


def make_repetitive_documents() -> list[tuple]:
    """Build exact and near duplicates, shared passages, periodic text and a long document."""
    rng = random.Random(3)
    base_text = generate_text(60, 1)
    passage = generate_text(14, 2)
    long_text = generate_text(40_000, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        base_text,
        base_text,
        "ab " * 3000,
        "x" * 5000,
        f"{long_text} {long_text[:20_000]}",
    ]
    for seed in range(40):
        edit_pos = rng.randrange(len(base_text))
        texts.append(f"{base_text[:edit_pos]}?{base_text[edit_pos + 1 :]}")
        texts.append(
            f"{generate_text(seed % 9, 100 + seed)}\n{passage}  {generate_text(seed % 7, 200 + seed)}"
        )
        texts.append(generate_text(40, seed, ["a"]))
    rng.shuffle(texts)
    return with_doc_ids(texts, first=-5)


@pytest.mark.parametrize(("size", "crowd"), [(24, 256), (24, 2), (5, 8)])
def test_byte_dedup_matches_reference(spark, size, crowd):
    rows = make_repetitive_documents()
    actual = remove_repeated_bytes(
        documents(spark, rows), size, shard_bytes=5000, crowd=crowd
    )
    actual = actual.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
    assert collect_row_counts(actual) == Counter(
        reference_remove_repeated_bytes(rows, size)
    )


@pytest.mark.parametrize(("size", "crowd"), [(20, 256), (6, 2), (1, 8)])
def test_passage_dedup_matches_reference(spark, size, crowd):
    rows = make_repetitive_documents()
    actual = remove_repeated_passages(
        documents(spark, rows), size, shard_words=2000, crowd=crowd
    )
    assert collect_row_counts(actual.drop("spans")) == Counter(
        reference_keep_first_occurrences(rows, size)
    )


def test_duplicate_span_requires_400_bytes_within_one_document(spark):
    long_text, short_text, split_text = (
        generate_text(200, seed, list("abcdefgh")) for seed in range(3)
    )
    texts = [
        f"<{long_text[:400]}>",
        f"[{long_text[:400]}]",
        f"<{short_text[:399]}>",
        f"[{short_text[:399]}]",
    ]
    rows = with_doc_ids(
        [*texts, split_text[:300], split_text[300:600], split_text[:600]]
    )
    actual = {
        row.doc_id: row
        for row in remove_repeated_bytes(documents(spark, rows)).collect()
    }
    assert (actual[0].spans, actual[0].kept, actual[1].kept) == (
        [(1, 401)],
        b"<>",
        b"[]",
    )
    assert [actual[doc_id].n_removed for doc_id in range(2, 7)] == [0] * 5


def test_byte_dedup_empties_all_copies_of_duplicate_rows(spark):
    rows = [(1, "abcdef"), (1, "abcdef"), (1, "uvwxyz"), (None, "-vwxy-"), (None, None)]
    actual = remove_repeated_bytes(documents(spark, rows), 4).select("doc_id", "kept")
    assert collect_row_counts(actual) == {
        (1, b""): 2,
        (1, b"uz"): 1,
        (None, b"--"): 1,
        (None, b""): 1,
    }


def test_passage_dedup_preserves_duplicate_rows_and_orders_null_ids_last(spark):
    rows = [
        (None, "a b c d"),
        (7, "a b c"),
        (7, "a b c"),
        (7, "x y z"),
        (8, "x y z x y z"),
    ]
    actual = remove_repeated_passages(documents(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert collect_row_counts(actual) == {
        (None, "d"): 1,
        (7, "a b c"): 2,
        (7, "x y z"): 1,
        (8, ""): 1,
    }


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).count() == 0


def test_repeated_bytes_report_matches_reference(spark, data_dir):
    expected = reference_remove_repeated_bytes(
        read_sample_rows(data_dir / "sf0.001"), 400
    )
    actual = reports.repeated_bytes(spark, str(data_dir / "sf0.001"))
    assert collect_row_counts(actual) == Counter(
        (*row, sha256(retained_bytes).hexdigest()) for *row, retained_bytes in expected
    )


def test_repeated_passages_report_matches_reference(spark, sample):
    expected = reference_keep_first_occurrences(read_sample_rows(sample), 20)
    digests = Counter(
        (*row, sha256(retained_text.encode()).hexdigest())
        for *row, retained_text in expected
    )
    assert collect_row_counts(reports.repeated_passages(spark, str(sample))) == digests
