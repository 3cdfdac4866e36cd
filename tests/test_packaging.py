"""The library imports on its own, without the repository's other folders."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
import tempfile

MODULES = [
    "lakescope",
    "lakescope.__main__",
    "lakescope.profile",
    "lakescope.plans.storage",
    "lakescope.plans.tables",
    "lakescope.plans.logs",
    "lakescope.plans.bookkeeping",
    "lakescope.plans.profiles",
    "lakescope.plans.inventory",
    "lakescope.plans.approx",
    "lakescope.plans.streams",
    "lakescope.sources.catalog",
    "lakescope.sources.listing",
    "lakescope.sources.tables",
    "lakescope.sinks.views",
]


def test_library_imports_alone():
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    alone = tempfile.mkdtemp(prefix="lakescope-alone-")
    shutil.copytree(os.path.join(here, "lakescope"), os.path.join(alone, "lakescope"))
    code = "import importlib\nfor m in %r:\n    importlib.import_module(m)\nprint('ok')" % (MODULES,)
    done = subprocess.run([sys.executable, "-c", code], cwd=alone, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr
    assert done.stdout.strip() == "ok"
