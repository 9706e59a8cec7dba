"""Operators that turn a raw document collection into language-model training data."""

import os
import sys
from pathlib import Path

from pyspark import cloudpickle

_root = str(Path(__file__).resolve().parents[2])
_found_by_workers = [os.getcwd(), *os.environ.get("PYTHONPATH", "").split(os.pathsep)]
# Python workers import this package where it is on their path, and so share
# what it remembers between tasks; elsewhere functions travel with their code.
if _root not in map(os.path.realpath, _found_by_workers) and "site-packages" not in _root:
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
