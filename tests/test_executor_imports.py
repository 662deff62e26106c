"""Python code shipped to executors must not need this package installed there."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_sessions_stream_runs_from_another_working_directory(data_root, tmp_path):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        from fleetscope.plans import live
        spark = (SparkSession.builder.master("local[2]")
                 .config("spark.ui.enabled", "false")
                 .config("spark.sql.shuffle.partitions", "2")
                 .config("spark.checkpoint.dir", {str(tmp_path / "ck")!r})
                 .getOrCreate())
        n = live.stream_vehicle_sessions(spark, {data_root + "/sf0.001"!r},
                                         root={str(tmp_path / "run")!r}).count()
        print("sessions", n)
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "sessions " in done.stdout
