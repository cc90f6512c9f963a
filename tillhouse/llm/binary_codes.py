"""Binary vector codes learned by iterative quantisation (ITQ; Gong and Lazebnik, 2011) for Hamming-distance search."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import l2_normalize_rows

MAX_COMPONENTS = 128
MIN_CODE_BITS = 128
MAX_KEY_BITS = 32
ITERATIONS = 30

# Centring balances the bits but widens angles near the centre. Capping its norm limits that to a factor of two.
_MAX_CENTRE_NORM = 0.5
_NUM_PROBES = 4096


class BinaryCodeIndex(NamedTuple):
    """Encodes a vector as one bit per hyperplane and splits the code into a ``key_bits``-bit key per hash table.

    Two vectors are candidates if they share a key in any table and their codes are within Hamming distance ``radius``.
    """

    centre: np.ndarray
    planes: np.ndarray
    tables: int
    key_bits: int
    radius: int

    @property
    def key_type(self) -> np.dtype:
        return np.min_scalar_type((1 << self.key_bits) - 1)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Encode unit vectors as hash keys, with one row per vector and one column per table."""
        bits = ((vectors - self.centre) @ self.planes > 0).reshape(
            len(vectors), self.tables, self.key_bits
        )
        return (bits @ (1 << np.arange(self.key_bits))).astype(self.key_type)


def learn_rotation(
    projected: np.ndarray, rng: np.random.Generator, iterations: int = ITERATIONS
) -> np.ndarray:
    """Learn an ITQ rotation from a random start, alternately binarising the rows and minimising quantisation error."""
    rotation = np.linalg.qr(rng.standard_normal((projected.shape[1],) * 2)).Q.astype(
        projected.dtype
    )
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(
            projected.T @ np.sign(projected @ rotation) + 1e-3 * rotation
        )
        rotation = u @ vt
    return rotation


def _sample_threshold_pairs(
    sample: np.ndarray, min_cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs at exactly ``min_cosine`` by rotating each sampled vector roughly towards another one."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, _NUM_PROBES))]
    targets = targets + 0.1 * l2_normalize_rows(rng.standard_normal(targets.shape))
    orthogonal = l2_normalize_rows(
        targets - anchors * (targets * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal


def fit_code_index(
    sample: np.ndarray, min_cosine: float, num_cells: float, recall: float
) -> BinaryCodeIndex:
    """Fit an index to unit vectors, targeting about ``num_cells`` keys per table and ``recall`` at ``min_cosine``.

    The principal components are rotated, several times if the code needs more bits than there are components. The
    number of tables and the Hamming radius are then calibrated on pairs at exactly ``min_cosine``. If the target
    recall is not met, the keys are shortened until it is.
    """
    rng = np.random.default_rng(0)
    mean = sample.mean(axis=0)
    centre = mean * _MAX_CENTRE_NORM / max(np.linalg.norm(mean), _MAX_CENTRE_NORM)
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -MAX_COMPONENTS:]
    projected = (centred @ components).astype(np.float32)

    def estimate_num_tables(key_bits: int) -> int:
        miss_prob = 1 - (1 - math.acos(min_cosine) / math.pi) ** key_bits
        return math.ceil(
            max(
                MIN_CODE_BITS / key_bits,
                math.log(1 - recall, miss_prob) if miss_prob else 0,
            )
        )

    initial_key_bits = min(
        MAX_KEY_BITS, max(8, math.ceil(math.log2(max(num_cells, 1))))
    )
    num_rotations = math.ceil(
        1.5
        * initial_key_bits
        * estimate_num_tables(initial_key_bits)
        / components.shape[1]
    )
    planes = components @ np.hstack(
        [learn_rotation(projected, rng) for _ in range(num_rotations)]
    )

    left, right = (
        (vectors - centre) @ planes > 0
        for vectors in _sample_threshold_pairs(sample, min_cosine, rng)
    )
    bit_differs = left != right
    for key_bits in range(initial_key_bits, 0, -1):
        max_tables = planes.shape[1] // key_bits
        key_differs = (
            bit_differs[:, : max_tables * key_bits]
            .reshape(_NUM_PROBES, max_tables, key_bits)
            .any(axis=2)
        )
        recall_curve = 1 - np.logical_and.accumulate(key_differs, axis=1).mean(axis=0)
        if recall_curve[-1] >= recall:
            num_tables = min(
                max_tables,
                max(
                    int(np.argmax(recall_curve >= recall)) + 1,
                    estimate_num_tables(key_bits),
                ),
            )
            radius = int(bit_differs[:, : num_tables * key_bits].sum(axis=1).max())
            return BinaryCodeIndex(
                centre, planes[:, : num_tables * key_bits], num_tables, key_bits, radius
            )
    return BinaryCodeIndex(centre, planes[:, :0], tables=1, key_bits=0, radius=0)
