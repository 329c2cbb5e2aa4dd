"""Binary codes for vectors using iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Each code is split into equal-width keys, one per table, for multi-index hashing (Norouzi, Punjani
and Fleet, 2012). Two vectors are a candidate pair if their keys match in at least one table and
their full codes are within a Hamming radius.
"""

from dataclasses import dataclass

import numpy as np

_MAX_KEY_BITS = 24
_MAX_COMPONENTS = 128
_ITERATIONS = 20
_CALIBRATION_PAIRS = 4000
# Centring on a point near the unit sphere would give opposite codes to close vectors around it.
_MAX_CENTROID_NORM = 0.7


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row. Rows must be finite and non-zero."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, as float64, to avoid overflow or underflow when squared."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


@dataclass(frozen=True)
class BinaryCoder:
    centre: np.ndarray
    planes: np.ndarray
    tables: int
    radius: int

    @property
    def key_bits(self) -> int:
        return self.planes.shape[1] // self.tables

    @property
    def key_type(self) -> str:
        return "<u2" if self.key_bits <= 16 else "<u4"

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's hash key per table, or all zeros on a dimension mismatch."""
        if unit_vectors.shape[1] != len(self.centre):
            return np.zeros((len(unit_vectors), self.tables), self.key_type)
        bits = (unit_vectors - self.centre) @ self.planes > 0
        bits_by_table = bits.reshape(len(unit_vectors), self.tables, self.key_bits)
        return (bits_by_table @ (1 << np.arange(self.key_bits))).astype(self.key_type)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation that minimises the quantisation error of centred points."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        codes = np.where(points @ rotation > 0, 1.0, -1.0)
        # Regularise towards the current rotation in directions a tiny sample leaves undetermined.
        u, _, vt = np.linalg.svd(points.T @ codes + 1e-6 * rotation)
        rotation = u @ vt
    return rotation


def fit_coder(
    sample: np.ndarray, min_cosine: float, tables: int, recall: float, seed: int = 0
) -> BinaryCoder:
    """Learn rotations on half of the sample and calibrate the key width on the held-out half.

    Each rotation yields one bit per principal component, so several are learned from different
    random initialisations. Selects the widest keys that meet the target ``recall`` on calibration
    pairs with a cosine similarity of exactly ``min_cosine``; closer pairs have higher recall.
    """
    rng = np.random.default_rng(seed)
    vectors = normalize_vectors(sample)
    training = vectors[: (len(vectors) + 1) // 2]
    held_out = vectors[len(vectors) // 2 :]
    centroid = training.mean(axis=0)
    centroid *= _MAX_CENTROID_NORM / max(_MAX_CENTROID_NORM, np.linalg.norm(centroid))
    centred = training - centroid
    axes = np.linalg.eigh(centred.T @ centred)[1][:, -_MAX_COMPONENTS:]
    num_rotations = -(-tables * _MAX_KEY_BITS // axes.shape[1])
    planes = np.hstack(
        [axes @ learn_rotation(centred @ axes, rng) for _ in range(num_rotations)]
    )

    anchors, neighbours = _sample_pairs_at_cosine(min_cosine, held_out, rng)
    for key_bits in range(_MAX_KEY_BITS, -1, -1):
        coder = BinaryCoder(centroid, planes[:, : tables * key_bits], tables, radius=0)
        key_distances = np.bitwise_count(coder.keys(anchors) ^ coder.keys(neighbours))
        if (key_distances == 0).any(axis=1).mean() >= recall:
            break
    distances = key_distances.sum(axis=1)
    return BinaryCoder(
        centroid, coder.planes, tables, int(distances.max() + 2 * distances.std())
    )


def _sample_pairs_at_cosine(
    cosine: float, unit_vectors: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build pairs with similarity ``cosine`` by rotating each sampled vector towards another."""
    anchors, targets = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, _CALIBRATION_PAIRS))
    ]
    targets = targets + 0.1 * normalize_vectors(rng.standard_normal(targets.shape))
    orthogonal = targets - (targets * anchors).sum(axis=1, keepdims=True) * anchors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
