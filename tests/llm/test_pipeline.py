import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldtally.llm.frames import save_step
from tests.llm.support import documents, generate_text, read_sample_rows

pytestmark = pytest.mark.side_by_side


def test_every_stage_takes_effect(spark, tmp_path):
    benchmark_text = generate_text(30, 99)
    original_text = generate_text(20_000, 98)
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    rows = [
        (n, f"{generate_text(60, n)}\nfooter of the site", "xx", "site")
        for n in range(5)
    ]
    rows += [(5, None, "xx", "site"), (6, "1234 !!", None, None), (7, "", "xx", "site")]
    rows += [
        (8, original_text, None, None),
        (9, f"{original_text} ka", "xx", "blog"),
        rows[0],
    ]
    rows += [
        (10, f"{generate_text(40, 10)} {benchmark_text}", "xx", "blog"),
        (None, generate_text(50, 11), "xx", "blog"),
    ]
    docs = documents(spark, rows, "lang", "source").withColumn(
        "n_chars", F.lit(None).cast("long")
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(save_step(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert [result.count() for result in results] == [13, 10, 10, 8, 7, 7]
    first_doc = results[-2].filter("doc_id = 0").first()
    assert (first_doc.text, first_doc.n_chars) == (
        generate_text(60, 0),
        len(generate_text(60, 0)),
    )
    tokenized_rows = results[-1].collect()
    assert {row.doc_id for row in tokenized_rows} == {0, 1, 2, 3, 4, 8, None}
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in tokenized_rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path, sample):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(sample / name)[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_decontaminates_sample_and_retains_most_documents(spark, sample):
    text_by_id = dict(read_sample_rows(sample))
    benchmark_texts = [
        text for (text,) in read_sample_rows(sample, "text", table="benchmark")
    ]
    retained_rows = (
        corpus_pipeline.run(spark, str(sample))
        .filter("round_trips")
        .select("doc_id")
        .collect()
    )
    assert 0.85 * len(text_by_id) < len(retained_rows) < len(set(text_by_id.values()))
    assert not any(
        text in text_by_id[doc_id]
        for (doc_id,) in retained_rows
        for text in benchmark_texts
    )
