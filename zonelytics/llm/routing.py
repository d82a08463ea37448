"""Multi-stage shuffle planning, so that each task writes a few large blocks even with many target partitions."""

from __future__ import annotations

import math
from itertools import count


def shuffle_widths(n_partitions: int, fan_out: int) -> list[int]:
    """Return how many adjacent partitions share a block in each shuffle, given at most `fan_out` blocks per task.

    Every shuffle uses the same branching factor, which maximises the minimum block size.
    """
    n_shuffles = next(n for n in count(1) if fan_out**n >= n_partitions)
    branching_factor = next(n for n in count(1) if n**n_shuffles >= n_partitions)
    return [branching_factor**level for level in reversed(range(n_shuffles))]


def plan_passes(n_partitions: int, fan_out: int) -> list[range]:
    """Split the partitions into one range per pass, so that no pass writes more shuffle data than one full shuffle."""
    n_passes = next(n for n in count(1) if n * fan_out**n >= n_partitions)
    pass_size = math.ceil(n_partitions / n_passes)
    return [
        range(start, min(start + pass_size, n_partitions))
        for start in range(0, n_partitions, pass_size)
    ]
