"""T-occurrence search over the posting lists of one slice of documents (Li, Lu and Lu, 2008).

DivideSkip finds the documents that occur in at least T of a query's posting lists. It excludes the
longest lists, merges the short ones with a heap that skips documents that cannot reach T, and
verifies the remaining candidates by binary search. Here, shingles that occur in the same documents
share one posting list, whose *weight* is the number of those shingles.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from fractions import Fraction
from heapq import heappop, heappush
from math import log2
from typing import NamedTuple, TypeVar

import numpy as np

# Cost of a probe relative to a merge step, from the paper. Controls the long/short list split.
MU = 0.0085

Size = TypeVar("Size", int, np.ndarray)


class Record(NamedTuple):
    """A document with ``size`` shingles and its shared posting ``lists``, shortest first."""

    size: int
    doc_id: int
    component: int
    lists: np.ndarray
    weights: np.ndarray


def required_overlap(size: Size, other_size: Size, threshold: Fraction) -> Size:
    """Return the minimum overlap for sets of these sizes to meet the Jaccard threshold."""
    divisor = threshold.numerator + threshold.denominator
    return -(-threshold.numerator * (size + other_size) // divisor)


def min_candidate_size(size: Size, threshold: Fraction) -> Size:
    """Return the minimum set size that can meet the threshold against a set of ``size``."""
    return -(-threshold.numerator * size // threshold.denominator)


def merge_skip(
    posting_lists: list[list[int]],
    weights: list[int],
    min_weight: int,
    search_range: range,
    next_eligible: Callable[[int], int],
) -> Iterator[int]:
    """Yield values in ``search_range`` whose lists have a total weight of at least ``min_weight``.

    The input lists and the output are in ascending order. ``next_eligible`` returns the first value
    at or after its argument that the caller does not want skipped.
    """
    heap = []
    to_advance = range(len(posting_lists))
    target = search_range.start
    while (target := next_eligible(target)) < search_range.stop:
        for list_idx in to_advance:
            values = posting_lists[list_idx]
            pos = bisect_left(values, target)
            if pos < len(values) and values[pos] < search_range.stop:
                heappush(heap, (values[pos], list_idx))
        # Pop lists until they reach min_weight. No value below the last one popped can qualify.
        to_advance, total_weight = [], 0
        min_value = heap[0][0] if heap else None
        while total_weight < min_weight or (heap and heap[0][0] <= target):
            if not heap:
                return
            value, list_idx = heappop(heap)
            to_advance.append(list_idx)
            total_weight += weights[list_idx]
            if value > target:
                target = value
        if min_value == target == next_eligible(target):
            yield target
            target += 1


class SliceIndex:
    """Inverted index over one slice of records, ordered by size and document id."""

    def __init__(self, records: list[Record], threshold: Fraction) -> None:
        self._records = records = sorted(records, key=lambda record: record[:2])
        self._order = [record[:2] for record in records]
        self._threshold = threshold
        self._list_ids, list_idx, lengths = np.unique(
            np.concatenate([record.lists for record in records]),
            return_inverse=True,
            return_counts=True,
        )
        positions = np.repeat(
            np.arange(len(records)), [len(record.lists) for record in records]
        )
        self._postings = np.sort(list_idx * len(records) + positions)
        self._long_share = 1 / (MU * log2(lengths.max() + 1) + 1)

        # Only a record's own short lists take part in the merge. Any overlap the merge misses lies
        # entirely in the long lists of one of the two records, so its upper bound still holds.
        self._merged: dict[int, list[int]] = {}
        for pos, record in enumerate(records):
            overlap = required_overlap(record.size, record.size, threshold)
            for list_id in record.lists[: self._n_short(record, overlap)].tolist():
                self._merged.setdefault(list_id, []).append(pos)

        self._parents: dict[int, int] = {}
        self._run_ends = list(range(1, len(records) + 1))

    def link(self, query: Record) -> Iterator[tuple[int, int]]:
        """Union the query's component with those of earlier similar records; yield merged roots.

        Records already in the same component are skipped, so a group of near duplicates costs a few
        probes per member rather than one per pair.
        """
        for other in self._similar(
            query, lambda pos: self._next_outside(query.component, pos)
        ):
            root, child = sorted(
                (self._root(query.component), self._root(other.component))
            )
            self._parents[child] = root
            yield root, child

    def pairs(self, query: Record) -> Iterator[tuple[int, int]]:
        """Yield (record id, query id) for every earlier similar record, regardless of component."""
        for other in self._similar(query, lambda pos: pos):
            yield other.doc_id, query.doc_id

    def _similar(
        self, query: Record, next_eligible: Callable[[int], int]
    ) -> Iterator[Record]:
        """Yield similar records that precede the query, at positions ``next_eligible`` allows."""
        start = bisect_left(
            self._order, (min_candidate_size(query.size, self._threshold),)
        )
        search_range = range(start, bisect_left(self._order, query[:2]))
        if not search_range:
            return
        overlap = required_overlap(
            query.size, self._records[start].size, self._threshold
        )
        short_list_ids = query.lists[: self._n_short(query, overlap)].tolist()
        candidates = merge_skip(
            [self._merged.get(list_id, []) for list_id in short_list_ids],
            query.weights[: len(short_list_ids)].tolist(),
            overlap - int(overlap * self._long_share),
            search_range,
            next_eligible,
        )
        probes = None
        for pos in candidates:
            if probes is None:
                list_idx = np.searchsorted(self._list_ids, query.lists)
                in_index = self._list_ids.take(list_idx, mode="clip") == query.lists
                probes = list_idx[in_index] * len(self._records)
                weights = query.weights[in_index]
            found = self._postings.take(
                self._postings.searchsorted(probes + pos), mode="clip"
            )
            candidate = self._records[pos]
            min_overlap = required_overlap(query.size, candidate.size, self._threshold)
            if weights @ (found == probes + pos) >= min_overlap:
                yield candidate

    def _n_short(self, record: Record, overlap: int) -> int:
        """Count the lists left after excluding the longest, up to their fraction of ``overlap``."""
        suffixes = np.cumsum(record.weights[::-1])
        return len(suffixes) - int(
            suffixes.searchsorted(int(overlap * self._long_share), "right")
        )

    def _root(self, component: int) -> int:
        while (parent := self._parents.get(component, component)) != component:
            self._parents[component] = self._parents.get(parent, parent)
            component = parent
        return component

    def _next_outside(self, component: int, pos: int) -> int:
        """Return the first position at or after ``pos`` whose record is in another component."""
        root, skipped = self._root(component), []
        while (
            pos < len(self._records)
            and self._root(self._records[pos].component) == root
        ):
            skipped.append(pos)
            pos = self._run_ends[pos]
        for start in skipped:
            self._run_ends[start] = pos
        return pos
