import random
from collections import Counter

import numpy as np
import pytest

from fieldtally.llm import reports
from fieldtally.llm.arrays import lengths_to_offsets
from fieldtally.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from fieldtally.llm.qgrams import QGramIndex, choose_qgram_size
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_row_counts

pytestmark = pytest.mark.side_by_side


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def fewest_edits(passage: str, text: str) -> int:
    """Return the minimum edit distance to any substring of ``text``, computing the full DP table."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != passage_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    """Corrupt ``text`` with ``n_edits`` random substitutions, insertions or deletions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        n_deleted, inserted = rng.choice([(1, "#"), (0, "#"), (1, "")])
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


def benchmark(spark, rows: list[tuple]):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    ("alphabet", "ratio"), [("ab", 0.1), ("abcdé", 0.1), ("abc", 0.3), ("ab", 0)]
)
def test_qgram_filter_and_banded_search_match_brute_force(alphabet, ratio):
    rng = random.Random(alphabet)

    def generate_noise(max_length: int, min_length: int = 0) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    passages = [generate_noise(45, 12) for _ in range(6)]
    budgets = [int(len(passage) * ratio) for passage in passages]
    texts = ["", passages[0][:9], passages[0][9:]]
    for passage, budget in zip(passages * 8, budgets * 8):
        edited = apply_random_edits(passage, budget + rng.randint(0, 1), rng)
        texts.append(
            generate_noise(rng.choice([0, 30]))
            + edited
            + generate_noise(rng.choice([0, 30]))
        )
    q = min(
        choose_qgram_size(len(passage), budget, 8)
        for passage, budget in zip(passages, budgets)
    )
    index = QGramIndex(list(map(code_points, passages)), budgets, q)
    matches = index.search(
        code_points("".join(texts)), lengths_to_offsets(list(map(len, texts)))
    )

    distances = np.array(
        [[fewest_edits(passage, text) for passage in passages] for text in texts]
    )
    expected = [
        [doc, passage_idx, distances[doc, passage_idx]]
        for doc, passage_idx in np.argwhere(distances <= budgets)
    ]
    assert matches[:, :3].tolist() == expected
    for _, passage, edits, start, end in matches:
        assert fewest_edits(passages[passage], "".join(texts)[start:end]) == edits


@pytest.mark.parametrize("step", [1, -1])
@pytest.mark.parametrize("change", ["{0}{1}#", "{0}"])
def test_finds_match_when_edits_at_one_end_shift_alignment_off_qgram_diagonals(
    change, step
):
    passage = "".join(map(chr, range(0x4E00, 0x4E00 + 100)))
    edited = (
        "".join(change.format(*passage[pos : pos + 2]) for pos in range(0, 20, 2))
        + passage[20:]
    )
    texts = ["." * padding + edited[::step] for padding in range(40)]
    index = QGramIndex([code_points(passage[::step])], [10], 8)
    matches = index.search(
        code_points("".join(texts)), lengths_to_offsets(list(map(len, texts)))
    )
    assert matches[:, 2].tolist() == [10] * 40


def test_searches_repetitive_text_in_chunks():
    passage = "-" * 50 + "the only real words in it" + "-" * 10
    text = "-" * 30_000 + passage + "-" * 30_000
    index = QGramIndex([code_points(passage)], [8], 8)
    matches = index.search(code_points(text), lengths_to_offsets([len(text)]))
    assert matches.tolist() == [[0, 0, 0, 30_000, 30_000 + len(passage)]]


@pytest.mark.parametrize("index_chars", [1_000_000, 200])
def test_handles_edits_excerpts_and_edge_case_rows(spark, index_chars):
    short_item = generate_text(40, 1)[:90].strip().ljust(90, "x")
    long_item = generate_text(100, 2)[:400]
    items = [
        (1, short_item),
        (1, short_item),
        (None, long_item),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    reformatted = short_item.upper().replace(" ", " \n")
    contaminated = {
        f"😀  İ {reformatted} end": 1,
        f"{generate_text(50_000, 3)} {apply_random_edits(short_item, 9, random.Random(0))}": 1,
        f"{generate_text(9, 4)} {long_item[133:290]} {generate_text(9, 5)}": None,
    }
    over_edit_budget = "".join(
        "#" if pos % 9 == 4 else char for pos, char in enumerate(short_item)
    )
    clean = with_doc_ids(
        [*EDGE_CASE_TEXTS, over_edit_budget, long_item[:60], generate_text(500, 6)],
        first=10,
    )
    clean.append((0, "shares its id with a leak"))
    docs = documents(
        spark,
        [*with_doc_ids(contaminated), (None, short_item), (None, short_item), *clean],
    )
    rule = ContaminationRule(index_chars=index_chars)

    actual = find_contamination(docs, benchmark(spark, items), rule).collect()
    flagged = Counter(
        (row.doc_id, row.matches[0].item_id) for row in actual if row.matches
    )
    assert len(actual) == docs.count()
    assert flagged == Counter(
        [*with_doc_ids(contaminated.values()), (None, 1), (None, 1)]
    )
    assert [(1, 0, 0, 5, 5 + len(reformatted))] in [row.matches for row in actual]

    decontaminated = drop_contaminated(docs, benchmark(spark, items), rule)
    assert decontaminated.dtypes == docs.dtypes
    assert collect_row_counts(decontaminated.select("doc_id", "text")) == Counter(clean)


def test_empty_tables(spark):
    rows = [(1, generate_text(30, 1))]
    assert find_contamination(
        documents(spark, rows), benchmark(spark, [])
    ).collect() == [(1, [])]
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).count() == 0


def test_report_flags_documents_containing_benchmark_items(spark, sample):
    items = read_sample_rows(sample, "item_id", "text", table="benchmark")
    texts = dict(read_sample_rows(sample))
    actual = reports.benchmark_leaks(spark, str(sample)).collect()
    assert len(actual) == len(texts) and any(row.contaminated for row in actual)
    for row in actual:
        exact_match_ids = [
            item_id for item_id, item in items if item in texts[row.doc_id]
        ]
        assert set(exact_match_ids) <= set(row.item_ids) and row.contaminated == bool(
            row.item_ids
        )
        for item in (item for item_id, item in items if item_id in row.item_ids):
            assert any(
                item[pos : pos + 30] in texts[row.doc_id]
                for pos in range(len(item) - 29)
            )
