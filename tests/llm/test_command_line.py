"""Tests for running corpus jobs from the command line."""

import pytest
from pyspark.errors import AnalysisException

from salesflow.llm.__main__ import main
from tests.llm.corpora import get_test_data_dir, read_stored_rows


def test_job_applies_options_and_writes_result(spark, tmp_path):
    result_path = str(tmp_path / "result")
    shards_dir = tmp_path / "shards"
    options = ["--shards=2", f"--output-dir={shards_dir}"]
    main(["jump_hash_shards", get_test_data_dir("sf0.001"), result_path, *options])
    assert spark.read.parquet(result_path).count() == len(
        read_stored_rows(name="sf0.001")
    )
    assert sorted(
        partition_dir.name for partition_dir in shards_dir.glob("shard=*")
    ) == ["shard=0", "shard=1"]


def test_does_not_overwrite_existing_output_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        main(["quality_rules", get_test_data_dir("sf0.001"), str(tmp_path)])
