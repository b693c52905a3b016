"""The command-line runner, in its own process."""

from __future__ import annotations

import os
import subprocess
import sys


def test_cli_shows_a_job(small_dir, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # No Spark settings but the library's own.
    env = dict(os.environ, PYTHONPATH=repo, SPARK_CONF_DIR=str(tmp_path))
    out = subprocess.run([sys.executable, "-m", "civitas", "top_services", small_dir,
                          "--shared-dir", str(tmp_path), "--show", "2"],
                         capture_output=True, text=True, env=env, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "institution_id" in out.stdout and "rank" in out.stdout
