import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from fieldtally.llm import byte_bpe, reports
from fieldtally.llm.vocabulary import read_ranks, resolve_tokenizer_path, unpack_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_row_counts

pytestmark = pytest.mark.side_by_side


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("seed", range(3))
def test_batch_and_single_piece_merges_match_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)

    def generate_words(count: int, max_length: int) -> list[str]:
        samples = (
            rng.choices("aab", k=rng.randint(2, max_length)) for _ in range(count)
        )
        return list(dict.fromkeys(map("".join, samples)))

    tokens = [bytes([byte]) for byte in range(256)] + [
        word.encode() for word in generate_words(60, 6)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    merger = byte_bpe.PairMerger(ranks)
    encoding = build_tiktoken_encoding(ranks)
    pieces = generate_words(900, 70)
    expected = [pack_token_ids(encoding.encode_ordinary(piece)) for piece in pieces]
    assert merger.encode(pieces) == expected
    assert [merger.encode([piece])[0] for piece in pieces] == expected


@pytest.mark.parametrize("vocabulary", [reports.BYTE_RANKS, reports.MULTILINGUAL_RANKS])
def test_edge_case_and_long_texts_round_trip(spark, vocabulary):
    rank_file = resolve_tokenizer_path(vocabulary)
    long_word = generate_text(4000, 1).replace(" ", "")
    mixed_scripts = " ".join(
        f"{chr(code)}a{chr(code)} 1{chr(code)}" for code in range(0x530)
    )
    rows = with_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            long_word,
            "a" * 9001,
            " " * 700,
            mixed_scripts,
            generate_text(50_000, 2),
        ]
    )
    rows += [(None, "twice"), (None, "twice")]
    encoded = documents(spark, rows).select(
        "text", byte_bpe.encode("text", rank_file).alias("ids")
    )
    actual = encoded.select(
        "text", unpack_ids(), byte_bpe.decode("ids", rank_file)
    ).collect()
    encoding = build_tiktoken_encoding(read_ranks(rank_file))
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert (ids, decoded) == (
            encoding.encode_ordinary(text or ""),
            (text or "").encode(),
        )


def test_handles_null_ids_unknown_ids_and_empty_table(spark):
    rank_file = resolve_tokenizer_path(reports.BYTE_RANKS)
    inputs = [F.lit(None).cast("binary"), F.lit(pack_token_ids([64, 60_000]))]
    decoded = spark.range(1).select(
        *(byte_bpe.decode(ids, rank_file) for ids in inputs)
    )
    assert decoded.first() == (b"", "a\ufffd".encode())
    assert (
        documents(spark, []).select(byte_bpe.encode("text", rank_file)).collect() == []
    )


def test_report_matches_tiktoken(spark, sample):
    encoding = build_tiktoken_encoding(
        read_ranks(resolve_tokenizer_path(reports.BYTE_RANKS))
    )
    expected = Counter()
    for doc_id, text in read_sample_rows(sample):
        ids = encoding.encode_ordinary(text)
        digests = (
            sha256(content).hexdigest()
            for content in (pack_token_ids(ids), text.encode())
        )
        expected[(doc_id, len(ids), *digests)] += 1
    assert (
        collect_row_counts(reports.byte_bpe_round_trip(spark, str(sample))) == expected
    )
