import math
from collections import Counter

import pytest

from fieldtally.llm import reports
from fieldtally.llm.lm_scoring import count_ngrams, score_corpus, score_documents
from tests.llm.support import assert_matches_sql, documents, with_doc_ids, generate_text

pytestmark = pytest.mark.side_by_side


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").lower().encode().split())


def reference_ngram_counts(text: str | None, order: int) -> Counter:
    """Count n-grams of up to ``order`` words, including the empty n-gram once per word."""
    words = split_words(text)
    spans = (
        (start, start + n) for start in range(len(words)) for n in range(order + 1)
    )
    return Counter(words[start:end] for start, end in spans if end <= len(words))


def reference_backoff_score(
    text: str | None, counts: Counter, order: int
) -> tuple[int, int, float]:
    words = split_words(text)
    backoffs = 0
    log_score = 0.0
    for end in range(1, len(words) + 1):
        ngram = words[max(0, end - order) : end]
        while ngram and not counts[ngram]:
            ngram, backoffs = ngram[1:], backoffs + 1
        log_score += math.log(
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / (counts[()] + 1)
        )
    return len(words), backoffs, log_score + backoffs * math.log(0.4)


def assert_scores(actual, expected: list[tuple]) -> None:
    rows = sorted((tuple(row)[:4] for row in actual.collect()), key=repr)
    assert rows == [pytest.approx(row) for row in sorted(expected, key=repr)]


@pytest.mark.parametrize(("order", "block_bytes"), [(3, 300), (5, 1 << 20), (1, 1)])
def test_leave_one_out_scores_match_reference(spark, order, block_bytes):
    texts = [
        None,
        "",
        " \n",
        "Ka",
        "ÖN\u00a0ka  unseen\tunseen",
        generate_text(30_000, 0),
    ]
    rows = with_doc_ids(
        [*texts, *(generate_text(n, n, ["ka", "lo"]) for n in range(30))]
    )
    rows += [(None, "a b c d"), (7, "x y z"), (7, "x y z")]
    counts = sum(
        (reference_ngram_counts(text, order) for _, text in reversed(rows)), Counter()
    )
    expected = []
    for doc_id, text in rows:
        counts.subtract(doc_counts := reference_ngram_counts(text, order))
        expected.append((doc_id, *reference_backoff_score(text, counts, order)))
        counts.update(doc_counts)
    docs = documents(spark, rows)
    assert_scores(
        score_corpus(docs, order, 0.4, block_bytes, partition_ngrams=900), expected
    )


def test_new_document_scores_match_hand_computed_values(spark):
    model = count_ngrams(documents(spark, with_doc_ids(["a b c", "a b d"])))
    actual = score_documents(
        documents(spark, with_doc_ids(["A b c", "d b c", "z", None])), model
    )
    expected_scores = [
        2 / 6 * 1 * 1 / 2,
        1 / 6 * (0.4 * 2 / 6) * (0.4 * 1 / 2),
        0.4 / 7,
        1,
    ]
    assert_scores(
        actual,
        list(zip(range(4), [3, 3, 1, 0], [0, 2, 1, 0], map(math.log, expected_scores))),
    )
    perplexities = dict(actual.select("doc_id", "perplexity").collect())
    assert (perplexities[2], perplexities[3]) == (pytest.approx(17.5), None)


def test_handles_empty_corpus_and_empty_model(spark):
    empty_docs = documents(spark, [])
    assert score_corpus(empty_docs).count() == 0
    actual = score_documents(
        documents(spark, [(1, "new")]), count_ngrams(empty_docs, order=1)
    )
    assert_scores(actual, [(1, 1, 1, math.log(0.4))])


def test_report_matches_reference_sql(spark, sample):
    assert_matches_sql(
        reports.backoff_scores(spark, str(sample)), "backoff_scores", sample
    )
