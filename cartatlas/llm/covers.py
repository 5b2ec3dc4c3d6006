"""Difference covers: small residue sets modulo a period into which any two positions can be moved by a common shift."""

import numpy as np

# Perfect difference sets keyed by period: every non-zero residue is the difference of exactly one pair of members.
PERFECT_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}


class DifferenceCover:
    """The sparsest cover in `PERFECT_COVERS` whose period is at most `max_period`."""

    def __init__(self, max_period: int):
        self.period = max(
            period for period in PERFECT_COVERS if period <= max(max_period, 1)
        )
        self.is_member = np.isin(np.arange(self.period), PERFECT_COVERS[self.period])
        self._size = int(self.is_member.sum())
        self._members_before = np.cumsum(self.is_member) - self.is_member
        shifted_masks = np.stack(
            [np.roll(self.is_member, -residue) for residue in range(self.period)]
        )
        self._shifts = (shifted_masks[:, None] & shifted_masks[None, :]).argmax(axis=2)

    def holds(self, positions: np.ndarray) -> np.ndarray:
        """Return whether each position belongs to the cover."""
        return self.is_member[positions % self.period]

    def shift(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the smallest shift that moves both positions of each pair into the cover; always below the period."""
        return self._shifts[left % self.period, right % self.period]

    def count_before(self, positions: np.ndarray | int) -> np.ndarray:
        """Count the cover positions that precede each position."""
        full_periods = positions // self.period
        return (
            full_periods * self._size
            + self._members_before[positions - full_periods * self.period]
        )
