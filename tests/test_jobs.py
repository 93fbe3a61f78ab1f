"""The command-line job end to end, in its own Spark process."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(args, cwd):
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    return subprocess.run(
        [sys.executable, "-m", "linkpred", *args], cwd=cwd, env=env, capture_output=True, text=True, timeout=600
    )


def test_command_line_job(scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "part.tsv"), "w") as fh:
        fh.write("1\t2\n1\t3\n2\t3\n2\t4\t1999\n3\t4\n4\t5\n5\t6\r\n")
    out = os.path.join(scratch, "out")
    done = _run(["jaccard", "--input", src, "--output", out, "--limit", "3", "--master", "local[2]"], scratch)
    assert done.returncode == 0, done.stderr[-2000:]
    part = [p for p in os.listdir(out) if p.startswith("part-")]
    with open(os.path.join(out, part[0])) as fh:
        assert fh.read().splitlines() == ["(0.6666666666666666, (1, 4))", "(0.3333333333333333, (4, 6))", "(0.25, (2, 5))"]
    again = _run(["jaccard", "--input", src, "--output", out, "--limit", "3", "--master", "local[2]"], scratch)
    assert again.returncode != 0


def test_malformed_input_fails_before_writing(scratch):
    src = os.path.join(scratch, "bad")
    os.makedirs(src)
    with open(os.path.join(src, "part.tsv"), "w") as fh:
        fh.write("1\t2\n# not an edge\n")
    out = os.path.join(scratch, "out")
    done = _run(["common-neighbors", "--input", src, "--output", out, "--limit", "3", "--master", "local[2]"], scratch)
    assert done.returncode != 0
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))
