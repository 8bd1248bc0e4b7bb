"""Text as arrays of code points, and classes of code points, for vectorised text work."""

from __future__ import annotations

import functools
import sys

import numpy as np

CODE_POINTS = sys.maxunicode + 1


def code_points(text: str) -> np.ndarray:
    """The text's code points as unsigned 32-bit integers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@functools.cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(CODE_POINTS)), bool, CODE_POINTS)
