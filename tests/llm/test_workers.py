"""The operators on executors where the package is not installed."""

import importlib
import inspect
import os
import pkgutil
import subprocess
import sys

import pyspark
from pyspark import cloudpickle

from payscope import llm, session

LOAD = """
import importlib.util, pickle, sys
assert importlib.util.find_spec("payscope") is None
pickle.load(sys.stdin.buffer)
"""


def test_functions_load_without_the_package():
    # Tasks use no session functions, but operators do, and here these travel along.
    session.ship_by_value(session)
    for found in pkgutil.iter_modules(llm.__path__):
        module = importlib.import_module(f"payscope.llm.{found.name}")
        own = [value for value in vars(module).values() if (inspect.isfunction(value) or inspect.isclass(value)) and value.__module__ == module.__name__]
        paths = {"PYTHONPATH": os.path.dirname(os.path.dirname(pyspark.__file__))}
        done = subprocess.run([sys.executable, "-c", LOAD], input=cloudpickle.dumps(own), env=os.environ | paths, cwd="/", capture_output=True)
        assert done.returncode == 0, (found.name, done.stderr.decode()[-500:])
