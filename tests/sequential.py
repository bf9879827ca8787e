"""The halving reducer by its definition, for comparison."""

import numpy as np


def sequential_fold(values):
    """The reducer by its definition, one value after the other."""
    it = iter(values)
    r = np.float32(next(it))
    with np.errstate(over="ignore"):
        for v in it:
            r = np.float32(np.float32(r + np.float32(v)) / np.float32(2.0))
    return float(r)
