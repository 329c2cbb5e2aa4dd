import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from fieldtally.llm import reports
from fieldtally.llm.language_id import (
    fit_language_model,
    identify_languages,
    keep_languages,
)
from fieldtally.llm.segmentation import (
    SegmentationLattice,
    PieceTrie,
    compute_word_log_likelihoods,
)
from fieldtally.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_row_counts

pytestmark = pytest.mark.side_by_side

PIECES = [b"a", b"b", b"c", b"ab", b"ba", b"aa", b"abc", b"cabab"]
WORDS = [b"a", b"abcabab", b"aaaaaa", b"cb", b"bababc"]
# Syllables for two synthetic languages.
SYLLABLES = {"xx": "ka lo mi ne".split(), "yy": "sch ung ver ne".split()}


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def fit(spark, rows: list[tuple]):
    rank_file = resolve_tokenizer_path(reports.MULTILINGUAL_RANKS)
    return fit_language_model(documents(spark, rows, "lang"), rank_file)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(80, n, SYLLABLES[lang]), lang)
        for n in range(5)
        for lang in SYLLABLES
    ]
    return fit(
        spark, [*rows, (1, None, "zz"), (2, "unlabelled", None), (None, "", "xx")]
    )


def test_lattice_sums_over_all_segmentations():
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2)
    trie = PieceTrie(PIECES)
    lattice = SegmentationLattice(pa.array(WORDS), trie)
    counts = np.arange(1, 6)
    likelihoods = [
        [
            sum(p[piece_ids].prod() for piece_ids in enumerate_segmentations(word))
            for word in WORDS
        ]
        for p in probs
    ]
    assert np.allclose(lattice.log_likelihoods(np.log(probs)), np.log(likelihoods))
    for lattice_bytes in (1, 3, 6):
        chunked = compute_word_log_likelihoods(
            pa.array(WORDS), trie, np.log(probs), lattice_bytes
        )
        assert np.allclose(chunked, np.log(likelihoods))

    expected = np.zeros(len(PIECES))
    for word, count, likelihood in zip(WORDS, counts, likelihoods[0]):
        for piece_ids in enumerate_segmentations(word):
            np.add.at(
                expected, piece_ids, count * probs[0][piece_ids].prod() / likelihood
            )
    assert np.allclose(lattice.expected_counts(np.log(probs[0]), counts), expected)


def test_long_word_does_not_underflow():
    lattice = SegmentationLattice(pa.array([b"c" * 5000]), PieceTrie(PIECES))
    assert math.isclose(
        lattice.log_likelihoods(np.full((1, len(PIECES)), -20.0))[0, 0], -100_000
    )


def test_held_out_accuracy(spark, sample):
    labels = dict(read_sample_rows(sample, "doc_id", "lang"))
    predictions = reports.document_languages(spark, str(sample)).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_classifies_on_full_text_and_marks_text_without_letters_undetermined(
    spark, model
):
    mostly_yy = f"{generate_text(2000, 1, SYLLABLES['xx'])} {generate_text(60_000, 2, SYLLABLES['yy'])}"
    rows = with_doc_ids([mostly_yy, "KALOMI", "kalo" * 35_000, *EDGE_CASE_TEXTS])
    predictions = {
        row.text: row
        for row in identify_languages(documents(spark, rows), model).collect()
    }
    assert model.languages == ["xx", "yy"]
    assert (predictions[mostly_yy].lang_pred, predictions["KALOMI"].lang_pred) == (
        "yy",
        "xx",
    )
    for text, row in predictions.items():
        has_letter = any(map(str.isalpha, text or ""))
        assert (row.lang_pred != "und") == (0 < row.score <= 1) == has_letter
    assert predictions[mostly_yy].score > 0.9 and predictions["KALOMI"].score > 0.99


def test_score_is_fraction_of_words_in_predicted_language(spark, model):
    docs = documents(spark, [(1, "kalo 12 mika -- lomi verung")])
    row = identify_languages(docs, model).first()
    assert (row.lang_pred, row.score) == ("xx", pytest.approx(0.75, abs=0.01))
    assert keep_languages(docs, model, min_score=0.8).isEmpty()


def test_language_filter_preserves_schema_and_values(spark, model):
    docs = documents(
        spark, [(1, "kalo"), (1, "kalo"), (None, "verung"), (2, "42"), (3, None)]
    )
    filtered = keep_languages(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert collect_row_counts(filtered.select("doc_id", "score")) == {
        (1, "other"): 2,
        (None, "other"): 1,
    }
    assert keep_languages(docs, model, ["yy"]).count() == 1


def test_tie_resolves_to_first_language(spark):
    tied_model = fit(spark, [(1, "same words", "b"), (2, "same words", "a")])
    row = identify_languages(documents(spark, [(1, "same")]), tied_model).first()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    row = identify_languages(documents(spark, [(1, "words")]), fit(spark, [])).first()
    assert (row.lang_pred, row.score) == ("und", 0)
