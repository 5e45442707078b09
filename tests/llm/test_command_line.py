"""Tests for the training-data query CLI."""

import runpy
import sys


def test_cli_runs_query_and_saves_result(spark, monkeypatch, sample_dir, output_dir):
    monkeypatch.setattr(
        sys,
        "argv",
        ["partledger.llm", "chat_examples", sample_dir, "--save", output_dir],
    )
    runpy.run_module("partledger.llm", run_name="__main__")
    replies_df = spark.read.parquet(f"{sample_dir}/conversations.parquet").filter(
        "role = 'assistant'"
    )
    assert spark.read.parquet(output_dir).count() == replies_df.count()
