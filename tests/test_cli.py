"""Tests that the CLI exposes every job and its options."""

import inspect
from pathlib import Path

import pytest

from pricewright.cli import build_parser, main, apply_overrides
from pricewright.jobs import all_jobs
from pricewright.settings import FULL_SETTINGS, QUICK_SETTINGS
from pricewright.sources.outputs import Output


def test_every_job_is_a_documented_command():
    usage = build_parser().format_help()
    job_docs = Path(__file__).parents[1].joinpath("docs", "jobs.md").read_text()
    assert all(name in usage and f"| `{name}` |" in job_docs for name in all_jobs())


def test_every_job_defaults_to_full_settings():
    params = (
        inspect.signature(job).parameters.get("settings") for job in all_jobs().values()
    )
    assert {param.default for param in params if param} == {FULL_SETTINGS}


def test_overrides_support_dotted_keys():
    updated = apply_overrides(
        QUICK_SETTINGS, ["debug=true", "learner_a.max_depth=2", "text.components=9"]
    )
    assert (updated.debug, updated.learner_a.max_depth, updated.text.components) == (
        True,
        2,
        9,
    )
    assert updated.learner_b == QUICK_SETTINGS.learner_b


@pytest.mark.parametrize("change", ["no_such_setting=1", "folds=1", "pseudo_share=2"])
def test_invalid_overrides_are_rejected(change):
    with pytest.raises((TypeError, ValueError)):
        apply_overrides(QUICK_SETTINGS, [change])


def test_cli_runs_job_with_options(spark, tiny_dir, tmp_path):
    main(
        [
            "tfidf_vocabulary",
            tiny_dir,
            "--text",
            "max_terms=7",
            "--result-dir",
            str(tmp_path),
        ]
    )
    assert Output.at(spark, str(tmp_path)).load_table("tfidf_vocabulary").count() == 7
