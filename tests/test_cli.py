"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pandas as pd

from tests.conftest import REPO, data_dir


def test_cli_writes_job_output():
    out = os.path.join(tempfile.mkdtemp(prefix="wickline-cli-"), "rsi")
    ckpt = tempfile.mkdtemp(prefix="wickline-cli-ckpt-")
    env = dict(os.environ, PYTHONPATH=REPO,
               PYSPARK_SUBMIT_ARGS=f"--conf spark.ui.enabled=false --conf spark.checkpoint.dir={ckpt} "
                                   "--conf spark.sql.shuffle.partitions=4 pyspark-shell")
    subprocess.run([sys.executable, "-m", "wickline", "rsi", data_dir("sf0.001"), out,
                    "--param", "period=14"], check=True, env=env, cwd=REPO, timeout=600,
                   capture_output=True)
    result = pd.read_parquet(out)
    assert list(result.columns) == ["symbol", "interval", "open_time", "rsi"]
    assert len(result) > 0 and result.rsi.between(0, 100).all()
