"""Set similarity join with adaptive prefix filtering (after Wang, Li and Feng) for one tile of sets.

If two sets must overlap in ``t`` tokens, they share at least ``k`` of their first
``size - t + k`` tokens. A longer prefix scans more inverted index entries, but requires more
matches and so leaves fewer candidates to verify. Each set uses the ``k`` with the lowest
estimated cost.
"""

import math
from fractions import Fraction

import numpy as np

from tarn.llm.arrays import (
    expand_counts,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

MAX_PREFIX_MATCHES = 6


def min_overlap[T: (int, np.ndarray)](sizes: T, threshold: Fraction) -> T:
    return -(-sizes * threshold.numerator // threshold.denominator)


class AdaptiveJoin:
    """Jaccard similarity self-join over an inverted index of set prefixes.

    ``tokens`` holds the concatenated non-empty sets, each sorted by the same global token order.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction):
        vocabulary, self._tokens = np.unique(tokens, return_inverse=True)
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        self._threshold = threshold
        self._is_probed = np.zeros(len(vocabulary), bool)
        self._needed = min_overlap(self._sizes, threshold)
        self._slack = self._sizes - self._needed

        prefix_lengths = np.minimum(self._slack + MAX_PREFIX_MATCHES, self._sizes)
        set_ids, positions = expand_counts(prefix_lengths)
        # An index entry at level k belongs to the prefixes that require more than k matches.
        self._levels = np.maximum(positions - self._slack[set_ids], 0)
        posting_keys = self._tokens[offsets[set_ids] + positions] * MAX_PREFIX_MATCHES
        order = np.argsort(posting_keys + self._levels, kind="stable")
        self._entries = set_ids[order]
        self._prefixes = lengths_to_offsets(prefix_lengths)
        boundary_keys = posting_keys + np.arange(MAX_PREFIX_MATCHES + 1)[:, None]
        self._bounds = np.searchsorted(
            (posting_keys + self._levels)[order], boundary_keys
        )
        self.matches = self._cheapest_matches()

    def connect(self, labels: np.ndarray) -> None:
        """Merge the labels of similar sets in place, skipping pairs that already share a label."""
        for probe_id in range(len(labels)):
            candidates = self.candidates(probe_id)
            batch_size = 1
            while len(candidates := candidates[labels[candidates] != labels[probe_id]]):
                similar_ids = self._verified(probe_id, candidates[:batch_size])
                if len(similar_ids):
                    labels_to_merge = labels[np.append(similar_ids, probe_id)]
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                candidates = candidates[batch_size:]
                batch_size = batch_size * 4

    def candidates(self, probe_id: int) -> np.ndarray:
        """Return earlier sets that pass the prefix and size filters, most prefix matches first."""
        min_matches = self.matches[probe_id]
        prefix_start = self._prefixes[probe_id]
        prefix = slice(prefix_start, prefix_start + self._slack[probe_id] + min_matches)
        starts = self._bounds[0, prefix]
        ends = self._bounds[min_matches, prefix]
        match_counts = np.bincount(self._entries[concat_ranges(starts, ends - starts)])[
            :probe_id
        ]
        candidate_ids = np.flatnonzero(match_counts >= min_matches)
        candidate_ids = candidate_ids[
            self._sizes[candidate_ids] >= self._needed[probe_id]
        ]
        candidate_ids = candidate_ids[
            self._needed[candidate_ids] <= self._sizes[probe_id]
        ]
        return candidate_ids[np.argsort(-match_counts[candidate_ids], kind="stable")]

    def _cheapest_matches(self) -> np.ndarray:
        """Return the required prefix match count with the lowest estimated cost for each set.

        Candidate counts are estimated by assuming that scanned index entries are randomly
        distributed over the sets (a Poisson model).
        """
        num_sets, costs = len(self._sizes), []
        for min_matches in range(1, MAX_PREFIX_MATCHES + 1):
            other_entries = (self._bounds[min_matches] - self._bounds[0] - 1) * (
                self._levels < min_matches
            )
            num_scanned = segment_sums(other_entries, self._prefixes)
            rate = num_scanned / num_sets
            prune_prob = np.exp(-rate) * sum(
                rate**k / math.factorial(k) for k in range(min_matches)
            )
            cost = num_scanned + min_matches + num_sets * (1 - prune_prob) * self._sizes
            costs.append(np.where(min_matches <= self._needed, cost, np.inf))
        return np.argmin(costs, axis=0) + 1

    def _verified(self, probe_id: int, candidates: np.ndarray) -> np.ndarray:
        probe_tokens = self._tokens[
            self._offsets[probe_id] : self._offsets[probe_id + 1]
        ]
        sizes = self._sizes[candidates]
        self._is_probed[probe_tokens] = True
        candidate_tokens = self._tokens[concat_ranges(self._offsets[candidates], sizes)]
        overlap = segment_sums(
            self._is_probed[candidate_tokens], lengths_to_offsets(sizes)
        )
        self._is_probed[probe_tokens] = False
        return candidates[
            overlap >= min_overlap(sizes + len(probe_tokens) - overlap, self._threshold)
        ]
