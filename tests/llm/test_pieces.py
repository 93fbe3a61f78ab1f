"""Memory that encoding takes before the first text."""

from __future__ import annotations

import subprocess
import sys

SCRIPT = """
import resource
from linkpred.llm import pieces

def peak():
    return resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024

before = peak()
pieces._characters()
print(peak() - before)
"""


def test_character_tables_take_little_memory():
    done = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True, check=True)
    assert int(done.stdout) < 60
