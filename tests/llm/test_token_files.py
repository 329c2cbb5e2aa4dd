import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fieldtally.llm import reports
from fieldtally.llm.token_files import (
    TokenFile,
    TokenFormat,
    read_token_files,
    write_token_files,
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


def reference_encode_documents(rows: list[tuple], layout: TokenFormat) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(layout.tokenizer))
    offset = 0
    results = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            layout.end_id,
        ]
        results.append((doc_id, np.array(token_ids, "<u4").tobytes(), offset))
        offset += len(token_ids)
    return results


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "length"),
    [(reports.WORD_TOKENIZER, True, 1, 8), ("byte_bpe_50k.json", False, 70_000, 1)],
)
def test_round_trip_preserves_document_order(
    spark, tmp_path, name, by_word, end_id, length
):
    # Quotation marks encode to end_id, so that token alone cannot mark document boundaries.
    texts = [
        *EDGE_CASE_TEXTS,
        '"". "?"',
        generate_text(30_000, 0),
        *(generate_text(n, n) for n in range(40)),
    ]
    rows = [
        (None, "last of all"),
        (3, texts[8]),
        *reversed(with_doc_ids(texts, first=-5)),
    ]
    layout = TokenFormat(
        resolve_tokenizer_path(name), end_id, sequence_length=length, by_word=by_word
    )
    manifest = write_token_files(
        documents(spark, rows), str(tmp_path), layout, file_bytes=20_000
    )
    assert manifest.count() > 1
    # Simulate a partial file left behind by a task whose executor was lost.
    (tmp_path / "tokens-000000-lost.arrows").write_bytes(b"half a file")
    actual = read_token_files(spark, str(tmp_path))
    assert collect_row_counts(actual) == Counter(
        reference_encode_documents(rows, layout)
    )


def test_documents_may_span_record_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = with_doc_ids(generate_text(n % 11, n) for n in range(200))
    layout = TokenFormat(
        resolve_tokenizer_path(reports.WORD_TOKENIZER), 1, sequence_length=32
    )
    write_token_files(documents(session, rows), str(tmp_path), layout)
    actual = read_token_files(session, str(tmp_path))
    assert collect_row_counts(actual) == Counter(
        reference_encode_documents(rows, layout)
    )


def test_sequences_are_zero_copy_views(spark, tmp_path):
    rows = [(1, "a b c d e f g h i")]
    layout = TokenFormat(
        resolve_tokenizer_path(reports.WORD_TOKENIZER), 1, pad_id=7, sequence_length=4
    )
    (entry,) = write_token_files(
        documents(spark, rows), str(tmp_path), layout
    ).collect()
    token_file = TokenFile(str(tmp_path / entry.name))
    assert (entry.n_docs, entry.n_tokens, entry.n_sequences, len(token_file)) == (
        1,
        10,
        3,
        3,
    )
    assert token_file.table.schema.types[:2] == [
        pa.list_(pa.uint16(), 4),
        pa.list_(pa.bool_(), 4),
    ]

    token_ids, mask = token_file[2]
    expected = np.frombuffer(
        reference_encode_documents(rows, layout)[0][1], "<u4"
    ).tolist()
    assert (token_ids.tolist(), mask.to_pylist()) == (
        [*expected[8:], 7, 7],
        [True, True, False, False],
    )
    assert token_file[1][0].tolist() == expected[4:8]
    assert (
        np.shares_memory(token_ids, token_file[2][0])
        and not mask.buffers()[1].is_mutable
    )


def test_empty_input_writes_no_token_files(spark, tmp_path):
    layout = TokenFormat(resolve_tokenizer_path(reports.WORD_TOKENIZER), 1)
    assert write_token_files(documents(spark, []), str(tmp_path), layout).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_report_matches_tokenizers_library(spark, data_dir):
    layout = TokenFormat(resolve_tokenizer_path(reports.WORD_TOKENIZER), 1)
    expected = reference_encode_documents(
        read_sample_rows(data_dir / "sf0.001"), layout
    )
    checksums = (
        (doc_id, offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for doc_id, token_bytes, offset in expected
    )
    actual = reports.token_file_contents(spark, str(data_dir / "sf0.001"))
    assert collect_row_counts(actual) == Counter(checksums)
