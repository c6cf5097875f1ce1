"""Minimum overlap bounds for a Jaccard threshold, using integer arithmetic to avoid rounding errors."""

from dataclasses import dataclass

import numpy as np

Counts = int | np.ndarray


@dataclass(frozen=True)
class JaccardThreshold:
    """A similarity threshold: two sets link when their intersection is at least ``percent`` percent of their union."""

    percent: int

    def __post_init__(self) -> None:
        if not 1 <= self.percent <= 100:
            raise ValueError(
                f"A similarity threshold lies between 1 and 100 percent, not at {self.percent}."
            )

    def overlap(self, size: Counts, other_size: Counts) -> Counts:
        """Return the minimum overlap that sets of these two sizes need to meet the threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def overlap_with_any(self, size: Counts) -> Counts:
        """Return the minimum overlap needed to link to any other set, attained when the other set is a subset."""
        return -(-self.percent * size // 100)
