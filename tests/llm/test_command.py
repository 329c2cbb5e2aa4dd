from fieldtally.llm.__main__ import main
from tests.llm.support import read_sample_rows


def test_cli_writes_report(spark, sample, tmp_path):
    main(["benchmark_leaks", f"--source={sample}", f"--output={tmp_path}/leaks"])
    assert spark.read.parquet(f"{tmp_path}/leaks").count() == len(
        read_sample_rows(sample)
    )
