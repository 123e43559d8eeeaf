"""Operator code is serialized with its tasks, so it must unpickle on executors without the library installed."""

import importlib
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

from reelmerge import llm

UNPICKLE_WITHOUT_LIBRARY_SCRIPT = (
    "import pickle, sys; sys.modules['reelmerge'] = None; pickle.load(sys.stdin.buffer)"
)


def test_all_functions_and_classes_unpickle_without_library():
    module_names = [
        f"{llm.__name__}.{module.name}" for module in pkgutil.iter_modules(llm.__path__)
    ]
    modules = [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith("__main__")
    ]
    members = [
        value
        for module in modules
        for value in vars(module).values()
        if callable(value)
    ]
    pickled = cloudpickle.dumps(
        [
            value
            for value in members
            if getattr(value, "__module__", None) in module_names
        ]
    )
    result = subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_LIBRARY_SCRIPT],
        input=pickled,
        capture_output=True,
    )
    assert result.returncode == 0, result.stderr.decode()
