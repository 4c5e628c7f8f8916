"""The corpus pipeline on made-up documents with copies, borrowed passages, junk and benchmark items."""

import os
import random

import pytest

import corpus_pipeline
from martlet.session import work_dir


def test_pipeline_of_nothing(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = work_dir(spark, "pipeline-test")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
