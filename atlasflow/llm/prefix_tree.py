"""A prefix tree over ordered token sets, to find all pairs that are similar enough.

Sets with the same first tokens share a path, so what a set has in common with
that path is counted once for all of them.  A subtree is left as soon as the
tokens that remain can't lift any of its sets to the required overlap.  Many
queries walk down the tree together, level by level; levels get longer with
depth, because few sets still share a path there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from atlasflow.llm.packing import spread
from atlasflow.llm.text_arrays import mixed, window_hashes

_FIRST_LEVEL = 8
_WALK_TOKENS = 1 << 20


class Level(NamedTuple):
    """The nodes of one level in order of their parents, and the sets that end at each."""

    parent: np.ndarray
    start: np.ndarray
    end: np.ndarray
    least: np.ndarray  # smallest, largest set below, and the most tokens below
    largest: np.ndarray
    deepest: np.ndarray
    sets: np.ndarray
    first_set: np.ndarray


def overlap_needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Shared members that sets of these sizes need for a Jaccard similarity of ``percent`` / 100."""
    return -(-percent * (a + b) // (100 + percent))


class PrefixTree:
    """``tokens`` holds all sets end to end, each in rising order; set i belongs to group ``group[i]``.

    ``sizes`` are the full sizes of the sets, with members that no other set has.
    Only sets of one group are compared.
    """

    def __init__(self, tokens: np.ndarray, first: np.ndarray, sizes: np.ndarray, group: np.ndarray):
        owner = np.repeat(np.arange(len(sizes)), np.diff(first))
        _, rank = np.unique(tokens, return_inverse=True)
        key = group[owner] * (int(rank.max(initial=0)) + 1) + rank
        _, known, count = np.unique(key, return_inverse=True, return_counts=True)
        shared = count[known] > 1  # a token that one set of the group has can't be in common
        owner = owner[shared]
        _, self.tokens = np.unique(key[shared], return_inverse=True)
        self.first = np.searchsorted(owner, np.arange(len(sizes) + 1))
        self.sizes, self.group = sizes, group
        # Tokens are numbered by group, so each group has a range of numbers.
        most = np.full(int(group.max(initial=-1)) + 1, -1)
        np.maximum.at(most, group[owner], self.tokens)
        self.vocabulary = np.concatenate([[0], np.maximum.accumulate(most) + 1]) if len(most) else np.zeros(1, np.int64)
        self.widest = np.zeros(len(self.vocabulary) - 1, np.int64)  # tokens on each group's longest level
        self.levels = list(self._levels())

    def _levels(self) -> Iterator[Level]:
        length = np.diff(self.first)
        sets = np.flatnonzero(length)
        parent, depth, width = self.group[sets], 0, _FIRST_LEVEL
        while len(sets):
            start = self.first[sets] + depth
            end = np.minimum(start + width, self.first[sets + 1])
            key = mixed(parent.astype(np.uint64)) + window_hashes(self.tokens.astype(np.uint64), start, end)
            _, seen, node = np.unique(key, return_index=True, return_inverse=True)
            order = np.argsort(parent[seen], kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            self.widest = np.maximum(self.widest, np.bincount(self.group[sets[seen]], (end - start)[seen],
                                                              minlength=len(self.widest)).astype(np.int64))
            node, seen = place[node], seen[order]
            least, largest, deepest = np.full(len(seen), 1 << 62), np.zeros(len(seen), np.int64), np.zeros(len(seen), np.int64)
            np.minimum.at(least, node, self.sizes[sets])
            np.maximum.at(largest, node, self.sizes[sets])
            np.maximum.at(deepest, node, self.first[sets + 1] - end)
            over = end == self.first[sets + 1]
            ended = np.flatnonzero(over)[np.argsort(node[over], kind="stable")]
            yield Level(parent[seen], start[seen], end[seen], least, largest, deepest, sets[ended],
                        np.searchsorted(node[ended], np.arange(len(seen) + 1)))
            depth, width = depth + width, max(width, depth + width)
            sets, parent = sets[~over], node[~over]

    def similar(self, queries: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query set and a set of its group, other than itself, that are similar enough."""
        found = [(np.zeros(0, np.int64),) * 2]
        if self.levels:
            # Queries go in turns, so that those of one turn together meet about _WALK_TOKENS tokens on a level.
            turn = np.cumsum((np.diff(self.vocabulary) + self.widest)[self.group[queries]]) // _WALK_TOKENS
            cut = np.flatnonzero(np.diff(turn, prepend=-1, append=-1))
            found += [self._walk(queries[a:b], percent) for a, b in zip(cut[:-1], cut[1:])]
        return tuple(np.concatenate(x) for x in zip(*found))

    def _walk(self, queries: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        group = self.group[queries]
        room = np.diff(self.vocabulary)[group]
        base = np.cumsum(room) - room - self.vocabulary[group]  # where each query's own row of marks begins
        own, of = spread(self.first[queries], self.first[queries + 1])
        held = np.zeros(int(room.sum()) + 1, np.int32)
        held[base[of] + self.tokens[own] + 1] = 1
        before = np.cumsum(held)  # members of the queries up to each token
        held = held[1:]
        last = before[base + self.vocabulary[group + 1]]
        query, node, common = np.arange(len(queries)), None, None
        found = []
        for level in self.levels:
            under = group if node is None else node
            child, of = spread(np.searchsorted(level.parent, under, "left"), np.searchsorted(level.parent, under, "right"))
            query, node = query[of], child
            common = np.zeros(len(of), np.int64) if common is None else common[of]
            size = self.sizes[queries[query]]
            fits = (level.largest[node] * 100 >= percent * size) & (size * 100 >= percent * level.least[node])
            query, node, common, size = query[fits], node[fits], common[fits], size[fits]
            place, of = spread(level.start[node], level.end[node])
            common = common + np.bincount(of, held[base[query[of]] + self.tokens[place]], minlength=len(node)).astype(np.int64)
            left = last[query] - before[base[query] + self.tokens[level.end[node] - 1] + 1]
            needed = overlap_needed(size, np.maximum(level.least[node], -(-percent * size // 100)), percent)
            able = common + np.minimum(left, level.deepest[node]) >= needed
            query, node, common, size = query[able], node[able], common[able], size[able]
            ended, of = spread(level.first_set[node], level.first_set[node + 1])
            other = level.sets[ended]
            similar = (common[of] >= overlap_needed(size[of], self.sizes[other], percent)) & (other != queries[query[of]])
            found.append((queries[query[of][similar]], other[similar]))
            if not len(query):
                break
        return tuple(np.concatenate(x) for x in zip(*found))
