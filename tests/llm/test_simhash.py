import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from fieldtally.llm import reports
from fieldtally.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    build_band_masks,
    cluster_by_simhash,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    read_sample_rows,
    reference_connected_components,
)
from tests.support import collect_row_counts

pytestmark = pytest.mark.side_by_side


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def brute_force_duplicate_groups(rows: list[tuple]) -> Counter:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    return Counter(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )


def test_report_matches_brute_force(spark, sample):
    actual = reports.simhash_near_duplicates(spark, str(sample))
    assert collect_row_counts(actual) == brute_force_duplicate_groups(
        read_sample_rows(sample)
    )


def test_handles_edge_cases_long_texts_and_tied_bit_votes(spark):
    long_text = generate_text(60_000, 1)
    rows = with_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            "five words make two shingles",
            long_text,
            f"{long_text} more",
            "ONE",
        ]
    )
    actual = cluster_by_simhash(documents(spark, rows))
    actual = actual.selectExpr(
        "doc_id", "format_string('%016x', fingerprint)", "component_id"
    )
    assert collect_row_counts(actual) == brute_force_duplicate_groups(rows)


@pytest.mark.parametrize(
    ("radius", "tile_rows", "lane_rows"), [(4, 7, 10**6), (4, 3, 20), (9, 50, 9)]
)
def test_tiling_and_banding_preserve_connected_components(
    spark, radius, tile_rows, lane_rows
):
    rng = random.Random(radius)
    fingerprints = {0, -1, (1 << radius) - 1, -1 << radius + 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            flipped_bits = rng.sample(range(64), radius + rng.randint(0, 1))
            value ^= sum(1 << bit for bit in flipped_bits)
            fingerprints.add(value - (1 << 63))
    nodes = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    actual_edges = find_hamming_edges(nodes, radius, tile_rows, lane_rows).collect()
    expected_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    assert reference_connected_components(
        fingerprints, actual_edges
    ) == reference_connected_components(fingerprints, expected_edges)


@pytest.mark.parametrize("bits", [0, 5, 12, 13, 20, 27, 40])
def test_four_bit_flips_leave_at_least_one_band_unchanged(bits):
    rng = random.Random(bits)
    masks = build_band_masks(bits, 4)
    for _ in range(3000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flip_mask for mask in masks)


def test_keeps_exactly_one_row_per_cluster(spark):
    text_a, text_b, text_c = (generate_text(3000, seed) for seed in range(3))
    rows = [
        (5, text_a),
        (2, f"{text_a} end"),
        (None, text_a),
        (3, text_b),
        (3, text_b),
        (None, text_c),
    ]
    docs = documents(spark, [*rows, (8, None), (9, " ")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(2, f"{text_a} end"), (3, text_b), (None, text_c), (8, None)]
    assert collect_row_counts(deduplicated.select("doc_id", "text")) == Counter(
        expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).count() == 0
