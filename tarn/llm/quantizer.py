"""Inverted file with product-quantised residuals (IVF-PQ), after Jegou, Douze and Schmid."""

from typing import NamedTuple

import numpy as np

SAMPLES_PER_LIST = 24

_CODEWORDS, _SUBSPACE, _ITERATIONS = 256, 4, 8
_CODEBOOK_ROWS = 32 * _CODEWORDS
_TRIALS = 4096
_CHUNK = 1024


class Quantizer(NamedTuple):
    """IVF-PQ model: coarse centroids, a codebook per subspace, and the number of lists to probe."""

    centres: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls,
        unit_vectors: np.ndarray,
        num_lists: int,
        cosine_threshold: float,
        target_recall: float,
    ) -> "Quantizer":
        """Fit on shuffled unit vectors to find pairs at ``cosine_threshold`` with ``target_recall``.

        Centroids lie close to their training vectors, which would inflate the recall estimate, so
        the number of probes is tuned on held-out vectors. The model may have fewer than
        ``num_lists`` inverted lists.
        """
        unit_vectors = unit_vectors.astype(np.float32)
        train_size = len(unit_vectors) - min(len(unit_vectors) // 4, _TRIALS)
        centroids = _k_means(
            unit_vectors[:train_size],
            max(1, min(num_lists, train_size // SAMPLES_PER_LIST)),
        )
        held_out = (
            unit_vectors[train_size:]
            if train_size < len(unit_vectors)
            else unit_vectors
        )
        sample = unit_vectors[:_CODEBOOK_ROWS]
        residuals = _split_subspaces(
            sample - centroids[find_nearest_centroids(sample, centroids)[:, 0]]
        )
        codebooks = np.stack(
            [_k_means(subvectors, _CODEWORDS) for subvectors in residuals]
        )
        return cls(
            centroids,
            codebooks,
            _estimate_num_probes(held_out, centroids, cosine_threshold, target_recall),
        )

    def encode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's probed lists (its own first), PQ code and reconstruction error."""
        unit_vectors = unit_vectors.astype(np.float32)
        probed_lists = find_nearest_centroids(unit_vectors, self.centres, self.probes)
        residuals = _split_subspaces(unit_vectors - self.centres[probed_lists[:, 0]])
        codes = [
            find_nearest_centroids(subvectors, codebook)[:, 0]
            for subvectors, codebook in zip(residuals, self.codebooks)
        ]
        errors = residuals - np.stack(
            [codebook[code] for code, codebook in zip(codes, self.codebooks)]
        )
        return (
            probed_lists,
            np.column_stack(codes).astype(np.uint8),
            np.sqrt((errors**2).sum(axis=(0, 2))),
        )

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from one list's codes (rows) to exact queries (columns).

        Uses one lookup table per subspace (asymmetric distance computation).
        """
        residuals = _split_subspaces(
            (queries - self.centres[list_id]).astype(np.float32)
        )
        distances = np.tile((residuals**2).sum(axis=(0, 2)), (len(codes), 1))
        for subvectors, codebook, code in zip(residuals, self.codebooks, codes.T):
            lookup_table = (codebook**2).sum(axis=1)[
                :, None
            ] - 2 * codebook @ subvectors.T
            distances += lookup_table[code]
        return distances


def sample_size(num_lists: int) -> int:
    """Return the number of vectors to sample for ``Quantizer.fit`` with ``num_lists`` lists."""
    return max(SAMPLES_PER_LIST * num_lists, 2 * _CODEBOOK_ROWS) + _TRIALS


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids.

    The nearest comes first; the rest are unordered.
    """
    index_chunks = [np.zeros((0, k), np.intp)]
    for start in range(0, len(points), _CHUNK):
        distances = _relative_distances(points[start : start + _CHUNK], centroids)
        if k == 1:
            index_chunks.append(distances.argmin(axis=1)[:, None])
        else:
            index_chunks.append(np.argpartition(distances, (0, k - 1))[:, :k])
    return np.concatenate(index_chunks)


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - points @ (2 * centroids.T)


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % _SUBSPACE)))
    return padded.reshape(len(vectors), -1, _SUBSPACE).transpose(1, 0, 2).copy()


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(_ITERATIONS):
        assignments = find_nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _estimate_num_probes(
    unit_vectors: np.ndarray,
    centroids: np.ndarray,
    cosine_threshold: float,
    target_recall: float,
) -> int:
    """Estimate the number of probes needed to reach ``target_recall``, using synthetic pairs.

    Each pair is a sampled vector and a copy rotated towards another sample until their similarity
    equals ``cosine_threshold``. A pair is found if either vector probes the other's list. The
    measured recall must exceed the target by two standard errors.
    """
    rng = np.random.default_rng(0)
    source, direction = unit_vectors[rng.integers(len(unit_vectors), size=(2, _TRIALS))]
    direction = direction + 0.1 * rng.normal(size=direction.shape) / np.sqrt(
        direction.shape[1]
    )
    orthogonal = direction - source * (source * direction).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    rotated = (
        cosine_threshold * source + np.sqrt(1 - cosine_threshold**2) * orthogonal
    ).astype(np.float32)
    source_dists = _relative_distances(source, centroids)
    rotated_dists = _relative_distances(rotated, centroids)

    def count_probes(query_dists: np.ndarray, target_dists: np.ndarray) -> np.ndarray:
        return (
            query_dists
            <= query_dists[np.arange(_TRIALS), target_dists.argmin(axis=1), None]
        ).sum(axis=1)

    required_probes = np.minimum(
        count_probes(source_dists, rotated_dists),
        count_probes(rotated_dists, source_dists),
    )
    margin = 2 * np.sqrt(target_recall * (1 - target_recall) / _TRIALS)
    return int(
        np.quantile(required_probes, min(target_recall + margin, 1), method="higher")
    )
