"""Tests for the command-line interface."""

import subprocess
import sys

import pytest

from tablelearn import cli
from tablelearn.sources.models import load_weights
from tablelearn.sources.tables import read_table
from tests import brute_force
from tests.builders import make_channel_mean_onnx


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    help_text = parser.format_help()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "--data" in capsys.readouterr().out
        assert name in help_text


def test_job_accepts_output_and_epochs_options(spark, odd_dir, tmp_path):
    options = (
        "--output",
        tmp_path / "run",
        "--epochs",
        2,
        "--result",
        tmp_path / "result",
    )
    run(spark, "feed_online_network", "--data", odd_dir, *options)
    n_fed = read_table(spark, f"{tmp_path}/result").first().n_fed
    assert n_fed == 2 * len(brute_force.usable_feed(odd_dir))
    assert len(load_weights(spark, f"{tmp_path}/run/model")) == 2


def test_job_accepts_custom_onnx_model_file(spark, odd_dir, tmp_path, capsys):
    (tmp_path / "own.onnx").write_bytes(make_channel_mean_onnx())
    run(
        spark,
        "residual_network_embeddings",
        "--data",
        odd_dir,
        "--onnx",
        tmp_path / "own.onnx",
    )
    assert "embedding|" in capsys.readouterr().out
