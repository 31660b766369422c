"""Hierarchical index over 64-bit fingerprints in Gray order.

Fingerprints sorted by their rank in the binary-reflected Gray sequence have
neighbours that differ in few bits.  Each upper node keeps the bits that all
fingerprints below it share, as the AND and the OR of its members.  Two nodes
surely differ in every bit that one sets throughout and the other clears
throughout, so a pair of nodes with more such bits than the radius is dropped
together with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FAN_OUT = 16
PAIRS_PER_STEP = 1 << 18


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code word in the Gray sequence."""
    rank = codes.astype(np.uint64, copy=True)
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def build_levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(AND, OR) of the members of every node, from the fingerprints up to a single root."""
    levels = [(codes, codes)]
    while len(levels[-1][0]) > 1:
        both, either = levels[-1]
        starts = np.arange(0, len(both), FAN_OUT)
        levels.append((np.bitwise_and.reduceat(both, starts), np.bitwise_or.reduceat(either, starts)))
    return levels


def _children(parents: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    children = parents[:, None] * FAN_OUT + np.arange(FAN_OUT)
    return children, children < size


def near_pairs(codes: np.ndarray, radius: int, shared: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of Gray-ordered distinct codes that differ in at most ``radius`` bits.

    Only pairs that agree in all bits of ``shared`` count.  Pairs come in
    bounded arrays, so a dense group never fills the memory.
    """
    if len(codes) < 2:
        return
    levels = build_levels(codes)
    must_agree = np.uint64(shared)
    root = np.zeros(1, dtype=np.int64)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        level, left, right = stack.pop()
        if level == 0:
            apart = left != right
            if apart.any():
                yield left[apart], right[apart]
            continue
        step = PAIRS_PER_STEP // (FAN_OUT * FAN_OUT)
        if len(left) > step:
            stack.append((level, left[step:], right[step:]))
            left, right = left[:step], right[:step]
        both, either = levels[level - 1]
        a, a_ok = _children(left, len(both))
        b, b_ok = _children(right, len(both))
        ok = a_ok[:, :, None] & b_ok[:, None, :] & (a[:, :, None] <= b[:, None, :])
        pair, i, j = np.nonzero(ok)
        i, j = a[pair, i], b[pair, j]
        differing = (both[i] & ~either[j]) | (both[j] & ~either[i])
        keep = (np.bitwise_count(differing) <= radius) & ((differing & must_agree) == 0)
        if keep.any():
            stack.append((level - 1, i[keep], j[keep]))


def group_leaders(codes: np.ndarray, radius: int, shared: int) -> np.ndarray:
    """For Gray-ordered distinct codes, the position of the first code each one is linked to, directly or not."""
    leader = np.arange(len(codes))
    for left, right in near_pairs(codes, radius, shared):
        while True:
            a, b = leader[left], leader[right]
            low, high = np.minimum(a, b), np.maximum(a, b)
            split = low != high
            if not split.any():
                break
            np.minimum.at(leader, high[split], low[split])
            while True:
                jumped = leader[leader]
                if np.array_equal(jumped, leader):
                    break
                leader = jumped
    return leader
