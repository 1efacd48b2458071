"""Byte-pair encoding (BPE) and decoding with vectorised numpy merges.

The symbols of all distinct words in a batch are stored in one flat array. Each round finds every
word's lowest-ranked pair by binary search over the sorted pair keys and merges it in all words at
once. Words with no mergeable pair are removed from the array. No shuffle is required.

Vocabularies are byte-level BPE files in the JSON format of the ``tokenizers`` package. That package
runs only the file's Unicode normaliser and pre-tokenizer, so that its character tables apply; its
BPE model and decoder are never loaded.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerframe.llm.batches import (
    apply_batched,
    flag_run_starts,
    lengths_to_offsets,
    positions_in_runs,
    ranges,
    strings,
)
from ledgerframe.llm.text import whole_text

_SLICE_BYTES = 4 << 20
# Each task caches the tokens of the first chunks it processes, which include all frequent ones.
_CACHE_BYTES = 12 << 20
_NO_MERGE = np.iinfo(np.int32).max
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_WORD_DELIMITERS = "\n.,;:!?"
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class MergeTable:
    """BPE merge rules, stored as sorted pair keys with their ranks and merged token ids."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        ranks = np.arange(len(merged))
        creation_rank = np.full(
            np.concatenate([left, right, merged]).max(initial=0) + 1, -1
        )
        creation_rank[merged] = ranks
        # Merging all occurrences at once matches sequential merging only under this ordering.
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError(
                "every merge must come after the merges that make its two symbols"
            )
        keys = self._keys(left, right)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self.merged = merged.astype(np.int32)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return each word's token ids, given the concatenated symbols of non-empty words."""
        starts = lengths_to_offsets(lengths)[:-1]
        tokens = np.empty_like(symbols)
        token_counts = np.zeros_like(lengths)
        active_words = np.arange(len(lengths))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(active_words):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_done = min_ranks == _NO_MERGE
            drop_mask = np.repeat(is_done, lengths)
            tokens[ranges(starts[active_words[is_done]], lengths[is_done])] = symbols[
                drop_mask
            ]
            token_counts[active_words[is_done]] = lengths[is_done]

            pos = np.flatnonzero((ranks == np.repeat(min_ranks, lengths)) & ~drop_mask)
            # Pairs overlap in a run like "aaaa", so merge every other one, starting from the left.
            pos = pos[
                positions_in_runs(flag_run_starts(pos - np.arange(len(pos)))) % 2 == 0
            ]
            symbols[pos], ranks[pos], drop_mask[pos + 1] = (
                self.merged[ranks[pos]],
                -1,
                True,
            )
            lengths = lengths - np.diff(np.searchsorted(pos, offsets))
            symbols = symbols[~drop_mask]
            ranks = ranks[~drop_mask]
            active_words = active_words[~is_done]
            lengths = lengths[~is_done]

            merged_pos = np.flatnonzero(ranks < 0)
            stale = np.concatenate([merged_pos - 1, merged_pos])
            ranks[stale] = self._rank(
                symbols[stale], symbols.take(stale + 1, mode="wrap")
            )
        return _build_list_array(token_counts, tokens[ranges(starts, token_counts)])

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._keys(left, right)
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.ranks[indices], _NO_MERGE)


class BpeTokenizer:
    """A byte-level BPE tokenizer for Arrow arrays, with optional end-of-word suffixes.

    The file's pre-tokenizer must never join a word to the space or punctuation after it; none of
    the common ones do. Options that would change merging, such as dropout, are rejected.
    """

    def __init__(self, config: dict):
        _check_supported(config)
        model = config["model"]
        vocabulary = model["vocab"]
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._front_end = json.dumps(
            {
                "normalizer": config["normalizer"],
                "pre_tokenizer": config["pre_tokenizer"],
                "model": {"type": "WordLevel", "vocab": {}, "unk_token": ""},
            }
        )
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(*np.array(merges, np.int64).reshape(-1, 3).T)

        alphabet = _byte_alphabet()
        # Token id by code point: row 0 within a word, row 1 at the end of a word.
        self._letters = np.zeros((2, max(map(ord, alphabet)) + 1), np.int32)
        for char in alphabet:
            suffixed_char = char + (model.get("end_of_word_suffix") or "")
            self._letters[:, ord(char)] = vocabulary[char], vocabulary[suffixed_char]

        self._restores_bytes = config["decoder"] is not None
        id_to_bytes = [None] * (max({**vocabulary, **self.special}.values()) + 1)
        for token, token_id in {**vocabulary, **self.special}.items():
            is_byte_level = self._restores_bytes and alphabet.keys() >= set(token)
            token_bytes = (
                bytes(map(alphabet.get, token)) if is_byte_level else token.encode()
            )
            id_to_bytes[token_id] = token_bytes
        self._spellings = pa.array([*id_to_bytes, None], pa.binary())
        self._memo = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> BpeTokenizer:
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Special tokens are recognised but never added."""
        chunks, chunk_offsets = _split_at_word_boundaries(texts)
        cached, cached_ids = self._memo
        distinct = pa.concat_arrays([cached, chunks]).dictionary_encode()
        new_ids = self._encode_chunks(strings(distinct.dictionary.slice(len(cached))))
        chunk_ids = pa.concat_arrays([cached_ids, new_ids])
        if distinct.dictionary.nbytes + chunk_ids.nbytes <= _CACHE_BYTES:
            self._memo = distinct.dictionary, chunk_ids
        return _concat_list_groups(
            chunk_ids.take(distinct.indices.slice(len(cached))), chunk_offsets
        )

    def count(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""
        return self.encode(pa.array(texts, pa.string())).value_lengths().to_pylist()

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each id list, treating null lists as empty and skipping null or unknown ids.

        If the vocabulary has no decoder, the raw token strings are joined with spaces.
        """
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        tokens = self._spellings.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        separator = b"" if self._restores_bytes else b" "
        joined = pc.binary_join(
            _build_list_array(np.diff(offsets), tokens.drop_null()), separator
        )
        if not self._restores_bytes:
            return joined.view(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        """Split chunks into words and special tokens, and encode each distinct word once."""
        split_words = self._word_splitter()
        longest_first = sorted(self.special, key=len, reverse=True)
        split_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        # Key special tokens by id so that they cannot collide with a word.
        piece_to_index = {
            token_id: i for i, token_id in enumerate(self.special.values())
        }
        indices, offsets = [], [0]
        for chunk in chunks:
            for i, part in enumerate(split_specials(chunk)):
                for piece in [self.special[part]] if i % 2 else split_words(part):
                    indices.append(
                        piece_to_index.setdefault(piece, len(piece_to_index))
                    )
            offsets.append(len(indices))

        specials = pa.array(
            [[token] for token in self.special.values()], pa.list_(pa.int32())
        )
        encoded = pa.concat_arrays(
            [specials, self._encode_words(list(piece_to_index)[len(specials) :])]
        )
        return _concat_list_groups(
            encoded.take(pa.array(indices, pa.int32())), np.array(offsets)
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._letters[0][code_points]
        word_ends = np.cumsum(lengths) - 1
        symbols[word_ends] = self._letters[1][code_points[word_ends]]
        return self._merges.apply(symbols, lengths)

    def _word_splitter(self) -> Callable[[str], list[str]]:
        """Build a function to normalise and split text, with a fast path for plain Latin words."""
        tokenizer = tokenizers.Tokenizer.from_str(self._front_end)
        normalize = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

        def split_words(text: str) -> list[str]:
            return [word for word, _offsets in pre_tokenize(normalize(text))]

        probe = f" {_LATIN_LETTERS}"
        char_map = {ord(char): "".join(split_words(char)) for char in probe}
        if split_words(probe) != [probe.translate(char_map)]:
            return split_words
        is_latin_word = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch
        return lambda text: (
            [text.translate(char_map)] if is_latin_word(text) else split_words(text)
        )


def encode_texts(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add or replace ``token_ids`` with the encoding of the full ``text`` column.

    Null text produces no tokens. Rows are encoded independently, so duplicates are preserved and
    empty input gives empty output.
    """
    ids = apply_batched(
        tokenizer.encode, whole_text("text"), "array<int>", _SLICE_BYTES
    )
    return docs.withColumn("token_ids", ids)


def decode_tokens(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from ``token_ids``.

    A null list decodes to an empty string, and null or unknown ids are skipped.
    """
    return docs.withColumn("decoded", decoded_text("token_ids", tokenizer))


def decoded_text(token_ids_col: str, tokenizer: BpeTokenizer) -> Column:
    """Decode the ids in the named column, following the rules of :func:`decode_tokens`."""
    return apply_batched(tokenizer.decode, col(token_ids_col), "string")


def encode_and_decode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add ``token_bytes`` and ``decoded`` in a single pass.

    Follows the rules of :func:`encode_texts` and :func:`decode_tokens`. ``token_bytes`` holds the
    ids as little-endian 32-bit integers, the format that training data loaders read.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        byte_offsets = pc.multiply_checked(ids.offsets, pa.scalar(4, pa.int32()))
        buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(ids.values.to_numpy())]
        packed = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
        return pa.StructArray.from_arrays(
            [packed, tokenizer.decode(ids)], ["ids", "text"]
        )

    result = apply_batched(
        round_trip, whole_text("text"), "ids binary, text string", _SLICE_BYTES
    )
    return docs.withColumn("decoded", result).withColumns(
        {"token_bytes": col("decoded.ids"), "decoded": col("decoded.text")}
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or any(
        model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS
    ):
        raise ValueError(
            f"the model must be BPE without {', '.join(_UNSUPPORTED_MODEL_OPTIONS)}"
        )
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        raise ValueError(
            "the pre-tokenizer must end in ByteLevel, without a prefix space"
        )
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError("the decoder must be ByteLevel or absent")
    for token in config["added_tokens"]:
        if set(token["content"]) & {" ", *_WORD_DELIMITERS} or any(
            map(token.get, _UNSUPPORTED_TOKEN_OPTIONS)
        ):
            raise ValueError(
                f"the added token {token['content']!r} must be one literal word"
            )


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable bytes keep their code point; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    remapped = {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return independently encodable chunks and the offset of each text's first chunk.

    Texts are split between an ASCII letter and punctuation, and before any space that follows a
    character which cannot be whitespace.
    """
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    spaces = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    maybe_whitespace = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    is_split = np.zeros(len(data) + 1, bool)
    is_letter, is_delimiter = (
        _byte_membership_mask(data, chars)
        for chars in (string.ascii_letters, _WORD_DELIMITERS)
    )
    is_split[1:-1] = is_letter[:-1] & is_delimiter[1:]
    is_split[spaces[(prev1 > ord(" ")) & ~maybe_whitespace]] = is_split[
        offsets - offsets[0]
    ] = True
    splits = np.flatnonzero(is_split).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(splits, offsets - offsets[0])


def _byte_membership_mask(data: np.ndarray, characters: str) -> np.ndarray:
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _build_list_array(
    lengths: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def _concat_list_groups(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive group offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
