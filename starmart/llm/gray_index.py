"""A hierarchical index over bit codes in Gray order, searched for close pairs.

Neighbours in Gray order differ in few bits, so a handful of consecutive codes agree in most. An
upper node keeps only what its codes share: a mask of the bits they agree in, and those bits. Nodes
are grouped likewise, up to one root for each run of codes.

The search goes down two branches at once. What two nodes' shared bits differ in, all codes below them
differ in too. Masks grow on the way down and differences add up, and as soon as they exceed the
limit the whole groups are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Children of a node.
FANOUT = 8
# Pairs of nodes looked at together: bounds the memory of a search.
PAIRS_PER_STEP = 1 << 18


@dataclass
class Level:
    """Nodes in order: their shared bits, the mask of these, and where their children begin."""

    bits: np.ndarray
    mask: np.ndarray
    first_child: np.ndarray


def build_levels(codes: np.ndarray, runs: np.ndarray) -> list[Level]:
    """``codes`` (uint64) come in Gray order within each run; ``runs`` are the runs' first positions."""
    levels = [Level(codes, np.full(len(codes), ~np.uint64(0)), np.arange(len(codes) + 1))]
    while len(levels[-1].bits) > len(runs):
        below = levels[-1]
        sizes = np.diff(runs, append=len(below.bits))
        place = np.arange(len(below.bits)) - np.repeat(runs, sizes)
        starts = np.flatnonzero(place % FANOUT == 0)
        first = np.repeat(below.bits[starts], np.diff(starts, append=len(below.bits)))
        mask = ~np.bitwise_or.reduceat((below.bits ^ first) | ~below.mask, starts)
        levels.append(Level(below.bits[starts] & mask, mask, np.append(starts, len(below.bits))))
        runs = np.searchsorted(starts, runs)
    return levels


def close_pairs(codes: np.ndarray, runs: np.ndarray, max_bits: int, visited: list[int] | None = None
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within a run whose codes differ in at most ``max_bits`` bits, each once.
    ``visited`` collects how many pairs of nodes were looked at."""
    levels = build_levels(codes, runs)
    roots = np.arange(len(levels[-1].bits))
    open_ = [(len(levels) - 1, roots, roots)]
    while open_:
        depth, a, b = open_.pop()
        if not depth:
            apart = a != b
            yield a[apart], b[apart]
            continue
        first, below = levels[depth].first_child, levels[depth - 1]
        n_b = first[b + 1] - first[b]
        n_pairs = (first[a + 1] - first[a]) * n_b
        if len(a) > 1 and n_pairs.sum() > PAIRS_PER_STEP:
            half = len(a) // 2
            open_ += [(depth, a[:half], b[:half]), (depth, a[half:], b[half:])]
            continue
        pair = np.repeat(np.arange(len(a)), n_pairs)
        number = np.arange(len(pair)) - np.repeat(n_pairs.cumsum() - n_pairs, n_pairs)
        x, y = first[a][pair] + number // n_b[pair], first[b][pair] + number % n_b[pair]
        differences = np.bitwise_count((below.bits[x] ^ below.bits[y]) & below.mask[x] & below.mask[y])
        near = (x <= y) & (differences <= max_bits)
        if visited is not None:
            visited.append(len(pair))
        open_.append((depth - 1, x[near], y[near]))
