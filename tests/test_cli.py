"""The command-line jobs run end to end in their own process."""

import json
import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(args, scratch):
    env = dict(os.environ, PYTHONPATH=ROOT)
    cmd = [sys.executable, "-m", "depletion", "--master", "local[2]", "--checkpoint", os.path.join(scratch, "ckpt"), *args]
    out = subprocess.run(cmd, cwd=ROOT, env=env, capture_output=True, text=True, timeout=900)
    assert out.returncode == 0, out.stderr[-2000:]
    return json.loads(out.stdout.strip().splitlines()[-1])


def test_preprocess_train_forecast_from_the_command_line(data_root, scratch_dir):
    extract = os.path.join(data_root, "sf0.001", "inventory_daily.parquet")
    prep = os.path.join(scratch_dir, "prep")
    summary = _run(["preprocess", "--extract", extract, "--out", prep], scratch_dir)
    assert summary["training_rows"] > 0 and summary["holdout_rows"] > 0
    record = _run(["train", "--prep", prep, "--out", os.path.join(scratch_dir, "train"), "--trees", "3"], scratch_dir)
    assert record["training_rows"] == summary["training_rows"]
    assert record["cv_mae_mean"] is not None
    fc = _run(
        [
            "forecast", "--extract", extract, "--model", os.path.join(scratch_dir, "train", "model"),
            "--registry", os.path.join(prep, "oos_registry"), "--out", os.path.join(scratch_dir, "forecast"),
        ],
        scratch_dir,
    )
    assert fc["forecast_rows"] > 0
    assert os.listdir(os.path.join(scratch_dir, "forecast"))
