"""MinHash primitives: universal hash permutations of shingles, signatures and LSH banding."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.words import mix_bits

_EMPTY_SIGNATURE_VALUE = np.iinfo(np.uint32).max


class Banding(NamedTuple):
    """LSH banding parameters. Two signatures collide if all ``rows`` values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def catching(
        cls, similarity: float, num_permutations: int, max_false_negative_rate: float
    ) -> Banding:
        """Return the most selective banding that meets ``max_false_negative_rate`` at the given similarity."""
        for rows in range(num_permutations, 0, -1):
            for bands in range(1, num_permutations // rows + 1):
                if (1 - similarity**rows) ** bands <= max_false_negative_rate:
                    return cls(bands, rows)
        raise ValueError(
            f"{num_permutations} permutations cannot catch a similarity of {similarity:.2f} that surely."
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key per signature and band. Different bands have different keys."""
        keys = mix_bits(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = mix_bits(
                keys + signatures[:, row : self.bands * self.rows : self.rows]
            )
        return keys


def permute_shingles(
    shingles: np.ndarray, num_permutations: int
) -> Iterator[np.ndarray]:
    """Yield the shingles under each fixed permutation x -> a * x + b modulo 2 ** 64, reusing one output buffer.

    The upper 32 bits form the universal multiply-add-shift hash family (Dietzfelbinger, 1996).
    """
    values = np.empty_like(shingles)
    for multiplier, offset in mix_bits(
        np.arange(1, 2 * num_permutations + 1, dtype=np.uint64)
    ).reshape(-1, 2):
        np.multiply(shingles, multiplier | 1, out=values)
        yield np.add(values, offset, out=values)


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return one MinHash signature per text. Texts with no shingles get the uint32 maximum in every position."""
    has_shingles = np.diff(bounds) > 0
    starts = bounds[:-1][has_shingles]
    minhashes = np.stack(
        [
            np.minimum.reduceat(values, starts)
            for values in permute_shingles(shingles, num_permutations)
        ],
        axis=1,
    )
    signatures = np.full(
        (len(has_shingles), num_permutations), _EMPTY_SIGNATURE_VALUE, np.uint32
    )
    signatures[has_shingles] = minhashes >> 32
    return signatures
