"""Tests for running the corpus jobs from the command line."""

from pricewright.cli import build_parser, main
from pricewright.llm.__main__ import JOBS
from pricewright.sources.outputs import Output
from tests.support.tables import load_table


def test_exposes_keyword_arguments_as_cli_options():
    args = build_parser(JOBS).parse_args(["nearest_embeddings", "data", "--k", "3"])
    assert (args.k, args.query_every) == (3, 100)


def test_job_writes_result_table(spark, tiny_dir, tmp_path):
    main(["formatted_conversations", tiny_dir, "--result-dir", str(tmp_path)], JOBS)
    saved_rows = (
        Output.at(spark, str(tmp_path)).load_table("formatted_conversations").collect()
    )
    expected_ids = load_table(tiny_dir, "conversations")["conv_id"].unique().to_pylist()
    assert sorted(row.conv_id for row in saved_rows) == sorted(expected_ids)
