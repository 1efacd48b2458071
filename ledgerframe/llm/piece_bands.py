"""LSH bands over character shingles (pieces), for finding near-duplicate texts of any length.

Random-walk embeddings of whole texts lose alignment as edits accumulate. Shingles are sampled by
hash rather than position, so each is affected only by edits inside it. The probability that two
texts share a band therefore depends on their edit ratio, not on the number of edits.
"""

from __future__ import annotations

import numpy as np

_NUM_BANDS = 256
# (shingle length, shingles per band). A few edits can change every long shingle of a short text,
# so short texts also get bands of short shingles.
_LONG_PIECES, _SHORT_PIECES = (12, 2), (4, 3)
_SHORT_TEXT_LENGTH = 256
_PROBES = np.random.RandomState(0).randint(0, 1 << 64, (3, _NUM_BANDS), np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def piece_bands(text: str) -> np.ndarray:
    """Return the text's band keys. Two texts share a band if their keys match at the same index."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    configs = (
        [_LONG_PIECES]
        if len(code_points) > _SHORT_TEXT_LENGTH
        else [_LONG_PIECES, _SHORT_PIECES]
    )
    return np.concatenate(
        [_band_keys(code_points, *config) for config in configs]
    ).view(np.int64)


def _band_keys(
    code_points: np.ndarray, shingle_length: int, shingles_per_band: int
) -> np.ndarray:
    """Hash every shingle and build band keys from each probe's successor on the hash ring."""
    num_shingles = max(len(code_points) - shingle_length + 1, 1)
    hashes = np.zeros(num_shingles, np.uint64)
    for offset in range(min(shingle_length, len(code_points))):
        hashes = (
            hashes + code_points[offset : offset + num_shingles]
        ) * _HASH_MULTIPLIER
    hashes = np.sort((hashes ^ hashes >> 32) * _HASH_MULTIPLIER)
    keys = np.zeros(_NUM_BANDS, np.uint64)
    for sampled in hashes.take(
        np.searchsorted(hashes, _PROBES[:shingles_per_band]), mode="wrap"
    ):
        keys = (keys + sampled) * _HASH_MULTIPLIER
    return keys
