"""The batch command runs end to end in its own process and prints every table."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_full_analysis_command(sf001):
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run(
        [sys.executable, "-m", "blotter", "full-analysis", "--tables", sf001],
        cwd=REPO,
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    for name in ("top_crime_types", "location_hotspots", "yearly_trend", "arrest_percentage", "model_comparison"):
        assert f"== {name}" in done.stdout


def test_unknown_command_is_refused():
    done = subprocess.run([sys.executable, "-m", "blotter", "nope"], cwd=REPO, capture_output=True, text=True, timeout=60)
    assert done.returncode != 0 and "usage" in done.stderr
