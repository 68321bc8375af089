"""Numpy helpers: ranges of places and distinct numbers."""

from __future__ import annotations

import numpy as np


def range_places(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Every place of the ranges that begin at ``firsts`` and hold ``sizes`` places, one range after the other."""
    return np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def range_sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``cuts``."""
    return np.diff(np.append(0, np.cumsum(values))[cuts])


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct ``values`` in order; for millions of numbers, sorting beats the hashing of ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]
