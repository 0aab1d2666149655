"""The named-report command line, run as a separate job."""

import os
import subprocess
import sys
import uuid
from pathlib import Path

import pyarrow.parquet as pq

ROOT = Path(__file__).resolve().parents[1]


def test_cli_writes_report_output(data_root, scratch):
    out = f"{scratch}/cli-{uuid.uuid4().hex[:8]}"
    cmd = [
        sys.executable, "-m", "ledgerlens", "card_city_breakdown",
        "--data", str(data_root / "sf0.01"), "--param", "city=Varanpur", "--output", out, "--master", "local[2]",
    ]
    env = dict(os.environ, PYTHONPATH=str(ROOT))
    done = subprocess.run(cmd, cwd=scratch, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.column_names == ["exp_type", "spend"] and table.num_rows > 0


def test_cli_rejects_unknown_report(data_root):
    cmd = [sys.executable, "-m", "ledgerlens", "no_such_report", "--data", str(data_root / "sf0.01")]
    done = subprocess.run(cmd, cwd=str(ROOT), capture_output=True, text=True, timeout=120)
    assert done.returncode != 0 and "invalid choice" in done.stderr


def test_cli_lists_reports():
    done = subprocess.run([sys.executable, "-m", "ledgerlens", "--list"], cwd=str(ROOT), capture_output=True, text=True, timeout=120)
    names = done.stdout.split()
    assert done.returncode == 0 and "sales_top_markets" in names and names == sorted(names)
