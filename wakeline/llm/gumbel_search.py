"""Sample lattice paths without replacement using A* search with Gumbel perturbations.

Adding Gumbel noise to every path's log probability and taking the top k gives a sample without replacement.
The noise can be sampled top-down (Maddison et al., "A* Sampling", 2014; Kool et al., "Stochastic Beams", 2019):
a prefix's score is the maximum perturbed score of all paths that extend it, which makes it an exact heuristic.

The best prefix on the agenda (the priority queue) propagates its score to one child, sampled by probability, so it
remains the best until the path is complete. That child's siblings are added to the agenda with Gumbel scores
truncated at the parent's score. Each step is vectorized across all texts in a batch.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wakeline.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_start_mask,
    run_offsets,
)
from wakeline.llm.lattice import Lattice

# Upper bound on a Gumbel sample generated from a 52-bit uniform value.
_MAX_NOISE = 37.0
_INITIAL_STRIDE = 32
# A prefix follows path ``parent`` up to byte ``position``, then takes ``edge``. The empty prefix has edge -1.
_PREFIX_DTYPE = np.dtype(
    [
        ("row", "i8"),
        ("score", "f8"),
        ("parent", "i8"),
        ("position", "i8"),
        ("edge", "i8"),
    ]
)


class Paths(NamedTuple):
    """One path per text in ``rows``. ``offsets`` covers all texts, with empty ranges for those not in ``rows``."""

    rows: np.ndarray
    positions: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray
    log_probs: np.ndarray


class GumbelSearch:
    """Gumbel top-k search over the lattice of a text batch. A text's samples depend only on its seed and its bytes."""

    def __init__(self, lattice: Lattice, offsets: np.ndarray, seeds: np.ndarray):
        self._lattice = lattice
        self._offsets = offsets
        self._rows = offsets_to_row_indices(offsets)
        self._seeds = mix64(seeds)
        self._keys = np.repeat(
            self._seeds - offsets[:-1].astype(np.uint64), np.diff(offsets)
        )
        self._keys += np.arange(offsets[-1], dtype=np.uint64)
        self._taken: list[np.ndarray] = []
        self._agenda = np.zeros(len(seeds), _PREFIX_DTYPE)
        self._agenda["row"], self._agenda["position"], self._agenda["edge"] = (
            np.arange(len(seeds)),
            offsets[:-1],
            -1,
        )
        self._agenda["score"] = _gumbel(mix64(~self._seeds))

    def best_paths(self, n_samples: int) -> Iterator[Paths]:
        """Yield ``n_samples`` batches, each holding the next sample for every text that still has unsampled paths."""
        for remaining in range(n_samples, 0, -1):
            is_best = run_start_mask(self._agenda["row"])
            best_prefixes, self._agenda = self._agenda[is_best], self._agenda[~is_best]
            paths = self._complete(best_prefixes)
            self._add_passed_children(best_prefixes, paths, remaining)
            yield paths

    def log_inclusion(self, paths: Paths) -> np.ndarray:
        """Return each path's log probability of exceeding the best unsampled score. Call after drawing all samples."""
        margins = paths.log_probs - self._nth_scores(1)[paths.rows]
        return np.where(
            margins < -30,
            margins,
            np.log(-np.expm1(-np.exp(np.clip(margins, -30, 30)))),
        )

    def _noise(self, positions: np.ndarray, streams: np.ndarray | int) -> np.ndarray:
        """Return pseudorandom bits determined by the text's seed, byte position, number of paths so far and stream."""
        salts = (
            np.atleast_1d(streams).astype(np.uint64) << 16 | np.uint64(len(self._taken))
        ) * GOLDEN_RATIO_64
        return mix64(self._keys.take(positions) + salts)

    def _complete(self, prefixes: np.ndarray) -> Paths:
        """Complete each prefix via the children inheriting its score. Segments between cut points are independent."""
        lattice = self._lattice
        chosen_edges = np.full(self._offsets[-1], -1, np.int32)
        resume_at = self._offsets[1:].copy()
        resume_at[prefixes["row"]] = prefixes["position"]
        for parent_idx, parent_edges in enumerate(self._taken):
            branches = prefixes[prefixes["parent"] == parent_idx]
            starts = self._offsets[branches["row"]]
            shared = concat_ranges(starts, branches["position"] - starts)
            chosen_edges[shared], chosen_edges[branches["position"]] = (
                parent_edges[shared],
                branches["edge"],
            )
            resume_at[branches["row"]] += lattice.length[branches["edge"]]

        cuts = np.flatnonzero(lattice.is_cut[:-1])
        cursors = np.concatenate(
            [
                resume_at[resume_at < self._offsets[1:]],
                cuts[cuts > resume_at.take(self._rows.take(cuts))],
            ]
        )
        while len(cursors):
            chosen_edges[cursors] = edges = lattice.draw(
                cursors, _uniform(self._noise(cursors, 0))
            )
            cursors += lattice.length.take(edges)
            cursors = cursors.take(np.flatnonzero(~lattice.is_cut.take(cursors)))
        self._taken.append(chosen_edges)

        positions = np.flatnonzero(chosen_edges >= 0)
        edges = chosen_edges.take(positions)
        offsets = np.searchsorted(positions, self._offsets)
        log_probs = row_sums(lattice.log_prob.take(edges), offsets)
        return Paths(
            prefixes["row"], positions, edges, offsets, log_probs[prefixes["row"]]
        )

    def _add_passed_children(
        self, prefixes: np.ndarray, paths: Paths, top_k: int
    ) -> None:
        """Enqueue siblings along each path's new suffix until no deeper prefix can score within the ``top_k``."""
        lattice = self._lattice
        cum_log_probs = np.append(0, np.cumsum(lattice.log_prob.take(paths.edges)))
        rows = prefixes["row"]
        parent_scores = prefixes["score"]
        steps = np.searchsorted(
            paths.positions, prefixes["position"] + (prefixes["edge"] >= 0)
        )
        stride = _INITIAL_STRIDE
        while len(rows):
            counts = np.minimum(paths.offsets[rows + 1] - steps, stride)
            stride = stride + stride // 2
            expanded = concat_ranges(steps, counts)
            nodes = lattice.node[paths.positions[expanded]]
            degrees = lattice.first[nodes + 1] - lattice.first[nodes]
            edges = concat_ranges(lattice.first[nodes], degrees)
            step = np.repeat(expanded, degrees)
            siblings = np.flatnonzero(edges != paths.edges[step])
            edges = edges[siblings]
            step = step[siblings]
            path_idx = np.repeat(
                offsets_to_row_indices(lengths_to_offsets(counts)), degrees
            )[siblings]

            positions = paths.positions[step]
            log_probs = (
                cum_log_probs[step]
                - cum_log_probs[paths.offsets[rows]][path_idx]
                + lattice.log_prob[edges]
            )
            untruncated_scores = log_probs + _gumbel(
                self._noise(positions, lattice.length[edges])
            )
            candidates = np.flatnonzero(
                untruncated_scores > self._nth_scores(top_k)[rows][path_idx]
            )
            children = np.zeros(len(candidates), _PREFIX_DTYPE)
            children["row"], children["parent"] = (
                rows[path_idx[candidates]],
                len(self._taken) - 1,
            )
            children["position"], children["edge"] = (
                positions[candidates],
                edges[candidates],
            )
            children["score"] = -np.logaddexp(
                -untruncated_scores[candidates], -parent_scores[path_idx[candidates]]
            )
            self._keep_best(np.concatenate([self._agenda, children]), top_k)

            steps = steps + counts
            upper_bound = (
                cum_log_probs[steps] - cum_log_probs[paths.offsets[rows]] + _MAX_NOISE
            )
            is_active = (steps < paths.offsets[rows + 1]) & (
                upper_bound > self._nth_scores(top_k)[rows]
            )
            rows = rows[is_active]
            parent_scores = parent_scores[is_active]
            steps = steps[is_active]

    def _keep_best(self, prefixes: np.ndarray, top_k: int) -> None:
        order = np.lexsort((-prefixes["score"], prefixes["row"]))
        self._agenda = prefixes[order[_ranks(prefixes["row"][order]) < top_k]]

    def _nth_scores(self, rank: int) -> np.ndarray:
        """Return each text's agenda score at the one-based ``rank``, or -inf if it has fewer prefixes."""
        scores = np.full(len(self._seeds), -np.inf)
        entries = self._agenda[_ranks(self._agenda["row"]) == rank - 1]
        scores[entries["row"]] = entries["score"]
        return scores


def _ranks(rows: np.ndarray) -> np.ndarray:
    offsets = run_offsets(rows)
    return np.arange(len(rows)) - np.repeat(offsets[:-1], np.diff(offsets))


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> 12).view(np.int64) + 0.5) * 2.0**-52


def _gumbel(bits: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_uniform(bits)))
