"""The package stands on its own: every module imports, and none pulls in code from outside it."""

import importlib
import os
import pkgutil
import subprocess
import sys

import shoplens


def _module_names():
    return [m.name for m in pkgutil.walk_packages(shoplens.__path__, prefix="shoplens.")]


def test_every_module_imports():
    names = _module_names()
    assert {"shoplens.operators.clv", "shoplens.plans.clv_reports", "shoplens.streaming.jobs"} <= set(names)
    for name in names:
        importlib.import_module(name)


def test_no_module_depends_on_scripts_outside_the_package():
    # A fresh interpreter, so modules imported by other test folders do not count.
    code = (
        "import importlib, pkgutil, sys, shoplens\n"
        "for m in pkgutil.walk_packages(shoplens.__path__, prefix='shoplens.'):\n"
        "    importlib.import_module(m.name)\n"
        "print(sorted(m for m in sys.modules if m in ('__spark_entry__', '_checks') or m.startswith('_checks.')))\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(shoplens.__file__)))
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, cwd=root)
    assert out.stdout.strip() == "[]"
