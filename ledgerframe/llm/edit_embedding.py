"""A randomised embedding of edit distance into Hamming distance, with exact verification.

A random walk (Chakraborty, Goldenberg and Koucky, 2016) emits the character at its pointer on every
step. A random bit that depends only on the step and that character decides whether the pointer
advances. All texts share these bits, so after an edit two walks diverge until they realign on the
same character, and match from then on. Sampling and banding follow Zhang and Zhang (2017).

The bits are not evaluated one at a time. A lookup table stores how long a pointer stays on a
character reached at a given step, so one lookup advances all walks over many texts by a character.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import cycle, islice

import numpy as np

from ledgerframe.llm.batches import lengths_to_offsets, ranges

# Code points are hashed into this many symbols. An extra end-of-text sentinel stops the pointer.
_SYMBOLS = 251
_COIN_PERIOD = 4096
_LONGEST_WALK = 1 << 34
_TEXTS_AT_ONCE = 256
# Must be a power of two. A block takes about two steps per character, well under one period.
_BLOCK = 128
# With this few texts, numpy's call overhead exceeds the cost of advancing pointers one at a time.
_FEW_TEXTS = 3
# The same applies to verification with at most this many edits, which visits few diagonals.
_FEW_EDITS = 8
_RUN = 16
_WIDE_STRIP = 2048
_LONGEST_STRIDE = 256
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


class EditEmbedding:
    """Sketches and LSH bands from ``walks`` shared walks, each with ``samples`` four-bit samples.

    All texts share one reservoir sampler per sample, so the sampled step is uniform over a walk of
    any length, yet matches between two texts as often as their lengths allow. Each walk has
    ``bands`` bands of ``band_samples`` samples. Wider bands give fewer false-positive candidates,
    and more bands find more distant near-duplicates.
    """

    def __init__(
        self,
        walks: int = 8,
        samples: int = 32,
        bands: int = 8,
        band_samples: int = 10,
        seed: int = 0,
    ):
        if not (1 <= walks <= 8 and 1 <= band_samples <= min(samples, 14)):
            raise ValueError(
                "use 1 to 8 walks, and bands of 1 to 14 of a walk's samples"
            )
        self.walks, self.samples = walks, samples
        # RandomState's stream is frozen, so stored fingerprints stay valid across numpy upgrades.
        rng = np.random.RandomState(seed)
        self.coins = rng.randint(0, 256, (_COIN_PERIOD, _SYMBOLS + 1)).astype(np.uint8)
        self.coins[:, _SYMBOLS] = 0
        self.digits = rng.randint(0, 16, (walks * samples, _SYMBOLS + 1)).astype(
            np.uint8
        )
        self.bands = np.array(
            [
                walk * samples + rng.permutation(samples)[:band_samples]
                for walk in range(walks)
                for _band in range(bands)
            ]
        )
        # Precompute the steps at which each sample is replaced; a value holds until the next one.
        draws = []
        for walk, sample in np.ndindex(walks, samples):
            step = 0
            while step < _LONGEST_WALK:
                next_step = int((step + 1) / (1 - rng.random_sample()))
                draws.append((walk, step, sample, min(next_step, _LONGEST_WALK)))
                step = next_step
        self.draws = np.array(sorted(draws))

    def sketch(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row of four-bit samples per text."""
        sampled = np.empty((len(texts), self.walks * self.samples), np.uint8)
        longest_first = np.argsort([-len(text) for text in texts])
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            batch_indices = longest_first[start : start + _TEXTS_AT_ONCE]
            sampled[batch_indices] = self._walk(
                [texts[index] for index in batch_indices]
            )
        return self.digits[np.arange(sampled.shape[1]), sampled]

    def band_keys(self, sketches: np.ndarray) -> np.ndarray:
        """Pack the sampled bits into one integer key per sketch and band."""
        keys = np.zeros((len(sketches), len(self.bands)), np.int64)
        for sample_indices in self.bands.T:
            keys = keys << 4 | sketches[:, sample_indices]
        return keys

    @cached_property
    def _stays(self) -> np.ndarray:
        """Dwell times in steps, indexed by symbol, walk and arrival step, over two periods."""
        wait_flags = 1 - np.unpackbits(self.coins[:, :, None], 2, self.walks, "little")
        dwell_times = np.zeros_like(wait_flags)
        # The second pass completes the dwell times that wrap around the end of the period.
        for step in reversed(range(-_COIN_PERIOD, _COIN_PERIOD - 1)):
            dwell_times[step] = 1 + wait_flags[step] * dwell_times[step + 1]
        dwell_times[:, _SYMBOLS] = 0
        return np.tile(dwell_times.reshape(_COIN_PERIOD, -1).T, 2).ravel()

    @cached_property
    def _moves(self) -> list[list[bytes]]:
        """Whether the pointer advances, indexed by walk, step and symbol."""
        return [
            [row.tobytes() for row in self.coins >> walk & 1]
            for walk in range(self.walks)
        ]

    def _walk(self, texts: list[str]) -> np.ndarray:
        """Sample symbols from all texts block by block. Texts must be sorted longest first."""
        symbols = np.concatenate([text_to_symbols(text) for text in texts])
        lengths = np.array([len(text) for text in texts])
        starts = lengths_to_offsets(lengths + 1)[:-1]
        steps = np.zeros((self.walks, len(texts)), np.int64)
        sampled = np.full((len(texts), self.walks, self.samples), _SYMBOLS, np.uint8)
        offset = 0
        while (n_active := np.count_nonzero(lengths > offset)) > _FEW_TEXTS:
            positions = np.minimum(
                np.arange(offset, offset + _BLOCK)[:, None], lengths[:n_active]
            )
            block = symbols.take(starts[:n_active] + positions)
            steps = self._pass_block(
                block, steps[:, :n_active], lengths[:n_active] - offset, sampled
            )
            offset += _BLOCK
        for text, walk in np.ndindex(n_active, self.walks):
            suffix = symbols[
                starts[text] + offset : starts[text] + lengths[text] + 1
            ].tobytes()
            self._finish(walk, int(steps[walk, text]), suffix, sampled[text, walk])
        return sampled.reshape(len(texts), -1)

    def _pass_block(
        self,
        block: np.ndarray,
        steps: np.ndarray,
        remaining: np.ndarray,
        sampled: np.ndarray,
    ) -> np.ndarray:
        """Advance all walks through ``block`` (one column per text) and record its samples.

        ``steps`` holds the entry step for each walk and text, and the exit steps are returned.
        ``remaining`` counts each text's characters from the start of the block.
        """
        dwell_times = self._stays
        offsets = block.astype(np.int64) * (self.walks * 2 * _COIN_PERIOD)
        # A cursor indexes a symbol's dwell times: the walk's offset plus the step in the period.
        cursors = np.empty((_BLOCK + 1, *steps.shape), np.int64)
        walk_indices = np.arange(self.walks)[:, None]
        cursors[0] = walk_indices * 2 * _COIN_PERIOD + steps % _COIN_PERIOD
        flat = cursors.reshape(_BLOCK + 1, -1)
        for rows, arrival, departure in zip(
            np.tile(offsets, self.walks), flat, flat[1:]
        ):
            np.add(arrival, dwell_times[rows + arrival].astype(np.int64), departure)
        exit_steps = steps + cursors[-1] - cursors[0]

        draw_walks, draw_steps, draw_samples, expiry_steps = self.draws.T
        bounds = walk_indices * _LONGEST_WALK + [steps, exit_steps]
        start, stop = np.searchsorted(
            draw_walks * _LONGEST_WALK + draw_steps, bounds
        ).reshape(2, -1)
        draw = ranges(start, stop - start)
        pointer = np.repeat(np.arange(steps.size), stop - start)
        # Each character takes at least one step, so skip draws certain to be overwritten later.
        keep_mask = expiry_steps[draw] >= np.maximum(
            exit_steps, steps + remaining
        ).take(pointer)
        if keep_mask.any():
            draw = draw[keep_mask]
            pointer = pointer[keep_mask]
            targets = flat[0, pointer] + draw_steps[draw] - steps.take(pointer)
            walk, text = np.divmod(pointer, steps.shape[1])
            sampled[text, walk, draw_samples[draw]] = block[
                _last_row_within_limit(flat, pointer, targets), text
            ]
        return exit_steps

    def _finish(self, walk: int, step: int, suffix: bytes, sampled: np.ndarray) -> None:
        """Run one walk over the remaining ``suffix`` of a text, starting at ``step``."""
        move_tables = islice(cycle(self._moves[walk]), step % _COIN_PERIOD, None)
        pointer = 0
        pending_draws = self.draws[
            (self.draws[:, 0] == walk) & (self.draws[:, 1] >= step)
        ]
        for _walk, draw_step, sample, _expiry_step in pending_draws.tolist():
            while step < draw_step and suffix[pointer] != _SYMBOLS:
                n_steps = min(draw_step - step, _COIN_PERIOD)
                for moves in islice(move_tables, n_steps):
                    pointer += moves[suffix[pointer]]
                step += n_steps
            if suffix[pointer] == _SYMBOLS:
                return
            sampled[sample] = suffix[pointer]


def text_to_symbols(text: str) -> np.ndarray:
    """Convert text to walk symbols, followed by the end-of-text sentinel."""
    code_points = _code_points(text)
    # In numpy, dividing by a constant is much faster than taking the modulo.
    symbols = code_points - code_points // _SYMBOLS * _SYMBOLS
    return np.append(symbols.astype(np.uint8), np.uint8(_SYMBOLS))


def to_hex(sketches: np.ndarray) -> list[str]:
    """Encode each sketch as a fingerprint with one hexadecimal digit per sample."""
    return [row.tobytes().decode() for row in _HEX[sketches]]


def edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds ``limit``.

    Small limits use Ukkonen's diagonal algorithm and larger ones Myers' bit-parallel algorithm.
    Both exit early, so the runtime for unrelated texts scales with the limit, not their length.
    """
    if left == right:
        return 0
    len_diff = len(right) - len(left)
    if abs(len_diff) > limit:
        return None
    if limit <= _FEW_EDITS:
        return _ukkonen_distance(left, right, limit)
    a, b = _strip_common_affixes(_code_points(left), _code_points(right))
    # Try narrow bands first so that the cost for a similar pair is independent of the limit.
    bounds = [limit]
    while bounds[-1] > _WIDE_STRIP:
        bounds.append(bounds[-1] // 8)
    for bound in reversed(bounds):
        if (
            abs(len_diff) <= bound
            and (distance := _myers_banded_distance(a, b, bound)) is not None
        ):
            return distance
    return None


def _myers_banded_distance(a: np.ndarray, b: np.ndarray, limit: int) -> int | None:
    """Run Myers' bit-parallel algorithm on the band of diagonals reachable in ``limit`` edits.

    Only rows ``top`` to ``bottom`` of a column are stored. ``top_score`` is the distance in the
    first row, and the bit vectors ``vp`` and ``vn`` mark positive and negative vertical deltas.
    """
    a, b = sorted((a, b), key=len, reverse=True)
    distance = len_diff = len(a) - len(b)
    slack = (limit - len_diff) // 2
    stride = min(2 * slack + _RUN, _LONGEST_STRIDE)
    top = bottom = top_score = vp = vn = 0
    for start in range(0, len(b), stride):
        columns = b[start : start + stride].tolist()
        stop = start + len(columns)
        dropped = max(start - slack, 0) - top
        added = min(stop + len_diff + slack, len(a)) - bottom
        vp |= (1 << added) - 1 << bottom - top
        top_score += _net_vertical_delta(vp, vn, dropped) + len(columns)
        top = top + dropped
        bottom = bottom + added
        vp = vp >> dropped
        vn = vn >> dropped

        chars, row_mask = list(set(columns)), (1 << bottom - top) - 1
        packed = np.packbits(
            np.array(chars, np.uint32)[:, None] == a[top:bottom], 1, "little"
        )
        match_masks = {
            char: int.from_bytes(bits, "little") for char, bits in zip(chars, packed)
        }
        for eq in map(match_masks.get, columns):
            d0 = ((eq & vp) + vp ^ vp) | eq | vn
            hp = (vn | (d0 | vp) ^ row_mask) << 1 | 1
            vp = ((d0 & vp) << 1 | (d0 | hp) ^ row_mask) & row_mask
            vn = hp & d0
        vn &= row_mask
        # Distances never decrease along a diagonal, so the final cell's diagonal is a lower bound.
        distance = top_score + _net_vertical_delta(vp, vn, stop + len_diff - top)
        if distance > limit:
            return None
    return distance


def _net_vertical_delta(vp: int, vn: int, rows: int) -> int:
    mask = (1 << rows) - 1
    return (vp & mask).bit_count() - (vn & mask).bit_count()


def _strip_common_affixes(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _end in range(2):
        min_len = min(len(a), len(b))
        prefix_len = np.append(a[:min_len] != b[:min_len], True).argmax()
        a, b = a[prefix_len:][::-1], b[prefix_len:][::-1]
    return a, b


def _ukkonen_distance(a: str, b: str, limit: int) -> int | None:
    """Run Ukkonen's algorithm, pruning diagonals that cannot reach the end within ``limit``."""
    len_diff, frontier = len(b) - len(a), {0: -1}
    for edits in range(limit + 1):
        slack = limit - edits
        get_prev = frontier.get
        frontier = {}
        for k in range(
            max(-edits, len_diff - slack, -len(a)),
            min(edits, len_diff + slack, len(b)) + 1,
        ):
            stop = min(len(a), len(b) - k)
            pos = min(
                max(get_prev(k, -1) + 1, get_prev(k + 1, -1) + 1, get_prev(k - 1, -1)),
                stop,
            )
            while pos < stop and a[pos] == b[pos + k]:
                run = a[pos : pos + _RUN]
                pos += len(run) if b.startswith(run, pos + k) else 1
            frontier[k] = pos
        if frontier.get(len_diff) == len(a):
            return edits
    return None


def _last_row_within_limit(
    table: np.ndarray, columns: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Binary search each ascending column for the last row of the block within its limit."""
    rows, stride = np.zeros_like(columns), _BLOCK
    while stride := stride // 2:
        rows += stride * (table[rows + stride, columns] <= limits)
    return rows


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
