"""T-occurrence search: find the records that appear in at least T of a query's inverted lists.

MergeSkip and DivideSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches" (2008). This implementation deduplicates identical lists and weights each by its number of tokens,
because similar documents share hundreds of tokens that map to only a few distinct lists.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wakeline.llm.arrays import mix64, row_sums, run_offsets

# Cost ratio of binary search to merging, taken from the paper.
_MU = 0.0085


class InvertedList(NamedTuple):
    """A posting list of ascending record ids, shared by ``weight`` tokens."""

    records: list[int]
    weight: int


def build_inverted_lists(token_sets: Sequence[np.ndarray]) -> list[list[InvertedList]]:
    """Return each set's inverted lists, longest first, for the tokens it shares with at least one other set."""
    tokens = np.concatenate(token_sets)
    order = np.argsort(tokens, kind="stable")
    records = np.repeat(
        np.arange(len(token_sets)), [len(token_set) for token_set in token_sets]
    )[order]
    offsets = run_offsets(tokens[order])
    lengths = np.diff(offsets)
    signatures = row_sums(mix64(records.astype(np.uint64) + 1), offsets, np.uint64)
    _, first_indices, weights = np.unique(
        signatures, return_index=True, return_counts=True
    )
    lists_by_record: list[list[InvertedList]] = [[] for _ in token_sets]
    unique_lists = zip(
        lengths[first_indices].tolist(),
        offsets[first_indices].tolist(),
        weights.tolist(),
        strict=True,
    )
    for length, start, weight in sorted(unique_lists, reverse=True):
        if length > 1:
            postings = InvertedList(records[start : start + length].tolist(), weight)
            for record in postings.records:
                lists_by_record[record].append(postings)
    return lists_by_record


def merge_skip(
    lists: Sequence[InvertedList], threshold: int, upper_bound: int
) -> Iterator[tuple[int, int]]:
    """Yield (record, weight) for records below ``upper_bound`` whose total list weight is at least ``threshold``."""
    heap = [(postings.records[0], list_idx) for list_idx, postings in enumerate(lists)]
    heapq.heapify(heap)
    while heap and (record := heap[0][0]) < upper_bound:
        popped, weight = [], 0
        while heap and (
            heap[0][0] == record or weight + lists[heap[0][1]].weight < threshold
        ):
            popped.append(heapq.heappop(heap)[1])
            weight += lists[popped[-1]].weight
        if weight >= threshold:
            yield record, weight
            target = record + 1
        elif heap:
            # The popped lists alone cannot reach the threshold, so skip to the record at the top of the heap.
            target = heap[0][0]
        else:
            return
        for list_idx in popped:
            records = lists[list_idx].records
            if (position := bisect_left(records, target)) < len(records):
                heapq.heappush(heap, (records[position], list_idx))


def divide_skip(
    lists: Sequence[InvertedList],
    threshold: int,
    upper_bound: int,
    required_weight: Callable[[int], float],
) -> Iterator[int]:
    """Yield records below ``upper_bound`` whose total list weight is at least ``required_weight(record)``.

    ``required_weight(record)`` must be at least ``threshold``, and ``lists`` must be sorted longest first.
    The short lists are merged to generate candidates, which are then looked up in the long lists.
    """
    if sum(postings.weight for postings in lists) < threshold:
        return
    max_long_weight = min(
        threshold - 1, threshold / (_MU * math.log2(len(lists[0].records)) + 1)
    )
    n_long = long_weight = 0
    while long_weight + lists[n_long].weight <= max_long_weight:
        long_weight += lists[n_long].weight
        n_long += 1
    long_lists = lists[:n_long][::-1]
    for record, weight in merge_skip(
        lists[n_long:], threshold - long_weight, upper_bound
    ):
        slack = weight + long_weight - required_weight(record)
        for records, list_weight in long_lists:
            if slack < 0:
                break
            if (position := bisect_left(records, record)) == len(records) or records[
                position
            ] != record:
                slack -= list_weight
        if slack >= 0:
            yield record
