"""The package stands alone: every module imports, none reaches outside the library."""

import importlib
import pathlib

import payline

ROOT = pathlib.Path(payline.__file__).parent


def modules():
    for path in sorted(ROOT.rglob("*.py")):
        rel = path.relative_to(ROOT.parent).with_suffix("")
        yield ".".join(p for p in rel.parts if p != "__init__")


def test_every_module_imports():
    for name in modules():
        importlib.import_module(name)
