"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

A window is a run of consecutive words. A word is removed if it lies in a window that also occurs in
a document with a smaller id. This is equivalent to factorizing every document against every block
of earlier text, but blocks are partitioned so that only one can contain a given window:

1. Each window's anchor (minimizer) is its smallest n-gram hash, so identical windows have the same
   anchor. Documents are split into overlapping passages whose windows share an anchor.
2. A reference block contains the distinct passages of one anchor. Anchors found in only one
   document are filtered out using hashes alone, and an exact duplicate of an earlier passage is
   treated as one long factor without parsing.
3. The other passages are fetched and greedily factorized against the earlier part of their block.
   Long factors, and windows found across factor boundaries, become duplicate spans.
4. A block with too many passages for one task is instead exploded into individual windows, which
   are matched by grouping. This produces the same spans.

Exact duplicates of passages and individual windows are identified by hashes totalling 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    decode,
    expr,
    split,
    struct,
)

from ledgerframe.llm.batches import (
    apply_batched,
    flag_run_starts,
    map_rows,
    lengths_to_offsets,
    positions_in_runs,
    ranges,
    slices,
)
from ledgerframe.llm.relative_lz import Reference
from ledgerframe.llm.text import text_bytes, text_key
from ledgerframe.operators.keyed import repartition_by_key, summarize
from ledgerframe.sources.scratch import StagingArea, materialize

WINDOW_WORDS = 50

_MAX_WINDOWS_PER_PASSAGE = 64
_PASSAGE_KEYS = ["anchor", "digest"]
_DOCUMENT_KEYS = ["doc_id", "text_key"]
_SPANS_SCHEMA = "array<struct<start:int,end:int>>"
_ADDED_COLUMNS = ("n_words", "n_removed", "removed_spans", "kept_text")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_repeated_passages(
    docs_df: DataFrame, window_words: int = WINDOW_WORDS, max_block_passages: int = 2048
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text`` to every document.

    Spans are disjoint ranges of word positions, and ``kept_text`` is the remaining words joined by
    single spaces. Windows are matched against the original input, not the deduplicated text.
    ``max_block_passages`` bounds task memory and does not affect the result. Existing columns with
    the same names as the added ones are replaced.

    A null ``text`` has no words. Rows with the same ``doc_id`` are not deduplicated against each
    other, and rows with a null id are excluded from matching. Empty input gives empty output.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    keyed_df = docs_df.select(
        struct("*").alias("row"),
        col("doc_id").cast("long"),
        text_key("text").alias("text_key"),
    )
    words = text_bytes("row.text").alias("words")
    spans_df = duplicate_spans(
        keyed_df.select(*_DOCUMENT_KEYS, words), window_words, max_block_passages
    )
    doc_spans_df = spans_df.groupBy(_DOCUMENT_KEYS).agg(
        collect_set("span").alias("spans")
    )
    annotated_df = keyed_df.join(
        materialize(doc_spans_df).for_join(), _DOCUMENT_KEYS, "left"
    )

    result_schema = (
        f"n_words long, n_removed long, removed_spans {_SPANS_SCHEMA}, kept_text binary"
    )
    deduplicated_df = annotated_df.select(
        "row",
        apply_batched(_remove_spans, struct(words, "spans"), result_schema).alias(
            "cut"
        ),
    )
    passthrough_cols = [
        name for name in docs_df.columns if name.lower() not in _ADDED_COLUMNS
    ]
    flattened_df = deduplicated_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "cut.*"
    )
    return flattened_df.withColumn("kept_text", col("kept_text").cast("string"))


def duplicate_spans(
    texts_df: DataFrame, window_words: int, max_block_passages: int
) -> DataFrame:
    """Return one row per duplicate ``span``, given ``doc_id``, ``text_key`` and binary ``words``."""
    texts_df = texts_df.dropna(subset="doc_id")
    candidates_df = _find_candidate_passages(texts_df, window_words)
    first_occurrence = F.min(struct(*_DOCUMENT_KEYS, "start", "length")).alias("first")
    passages = materialize(candidates_df.groupBy(_PASSAGE_KEYS).agg(first_occurrence))

    occurrences_df = candidates_df.join(passages.for_join(), _PASSAGE_KEYS)
    exact_matches_df = occurrences_df.where("doc_id > first.doc_id").select(
        *_DOCUMENT_KEYS, _span(col("start"), expr("start + length"))
    )
    ranges_df = _find_repeated_ranges(
        passages.frame, texts_df, window_words, max_block_passages
    )
    partial_matches_df = occurrences_df.where("doc_id = first.doc_id").join(
        ranges_df, _PASSAGE_KEYS
    )
    return exact_matches_df.union(
        partial_matches_df.select(
            *_DOCUMENT_KEYS, _span(expr("start + head"), expr("start + tail"))
        )
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end")).alias("span")


def _find_candidate_passages(texts_df: DataFrame, window_words: int) -> DataFrame:
    """Return the positions of passages whose anchor occurs in more than one document."""
    schema = (
        "doc_id long, text_key long, start int, length int, anchor long, digest long"
    )
    with StagingArea(texts_df.sparkSession) as staging:
        passages_df = staging.keep(
            texts_df.mapInArrow(partial(_split_into_passages, window_words), schema)
        )
        is_shared = expr("min(doc_id) < max(doc_id) AS is_shared")
        shared_anchors = materialize(
            passages_df.groupBy("anchor").agg(is_shared).where("is_shared")
        )
        return materialize(
            passages_df.join(shared_anchors.for_join(), "anchor", "left_semi")
        ).frame


def _find_repeated_ranges(
    passages_df: DataFrame,
    texts_df: DataFrame,
    window_words: int,
    max_block_passages: int,
) -> DataFrame:
    """Find the ranges (``head`` to ``tail``) of each distinct passage that occur in earlier ones."""
    block_sizes_df = summarize(passages_df, ["anchor"], count("*").alias("size")).where(
        "size > 1"
    )
    is_oversized = (col("size") > max_block_passages).alias("crowded")
    request = struct(*_PASSAGE_KEYS, is_oversized, "first.start", "first.length")
    by_document = passages_df.join(block_sizes_df, "anchor").groupBy(
        "first.doc_id", "first.text_key"
    )
    requests_df = materialize(
        by_document.agg(collect_list(request).alias("requests"))
    ).for_join()
    passage_texts_df = materialize(
        map_rows(
            texts_df.join(requests_df, _DOCUMENT_KEYS).select(
                "doc_id", "words", "requests"
            ),
            _extract_passage_texts,
            "anchor long, doc_id long, digest long, words binary, crowded boolean",
        )
    ).frame

    blocks_df = repartition_by_key(
        passage_texts_df.where("NOT crowded").drop("crowded"), "anchor"
    )
    ranges_df = map_rows(
        blocks_df.sortWithinPartitions("anchor", "doc_id"),
        partial(_factorize_blocks, window_words),
        "anchor long, digest long, head int, tail int",
    )
    return ranges_df.union(
        _match_single_windows(passage_texts_df.where("crowded"), window_words)
    )


def _match_single_windows(passages_df: DataFrame, window_words: int) -> DataFrame:
    window_hashes_sql = f"""transform(sequence(1, size(list) - {window_words - 1}),
        head -> unhex(md5(array_join(slice(list, head, {window_words}), ' '))))"""
    # ISO-8859-1 maps every byte to its own character, so distinct words stay distinct.
    tokenized_df = passages_df.withColumn(
        "list", split(decode("words", "ISO-8859-1"), " ")
    )
    windows_df = tokenized_df.selectExpr(
        *_PASSAGE_KEYS, "doc_id", f"posexplode({window_hashes_sql}) AS (head, key)"
    )
    first_docs_df = summarize(windows_df, ["key"], F.min("doc_id").alias("owner"))
    duplicates_df = windows_df.join(first_docs_df, "key").where("owner < doc_id")
    return duplicates_df.selectExpr(
        *_PASSAGE_KEYS, "head", f"head + {window_words} AS tail"
    )


def _split_into_passages(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents into runs of windows sharing an anchor. The output contains no text."""
    ngram_size = 1 + window_words // 4
    for batch in chain.from_iterable(map(slices, batches)):
        word_hashes_by_doc = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
            for text in batch["words"].to_pylist()
        ]
        doc_lengths = np.array([len(word_hashes) for word_hashes in word_hashes_by_doc])
        offsets = lengths_to_offsets(doc_lengths)
        window_counts = np.maximum(doc_lengths - window_words + 1, 0)
        if not window_counts.any():
            continue
        hashes = _RangeHashes(np.concatenate(word_hashes_by_doc))
        ngram_starts = np.arange(offsets[-1] - ngram_size + 1)
        anchors = _sliding_min(
            hashes.of(ngram_starts, ngram_size), window_words - ngram_size + 1
        )

        window_starts = ranges(offsets[:-1], window_counts)
        row_idx = np.repeat(np.arange(len(batch)), window_counts)
        run_positions = positions_in_runs(
            flag_run_starts(anchors[window_starts]) | flag_run_starts(row_idx)
        )
        first_window_idx = np.flatnonzero(run_positions % _MAX_WINDOWS_PER_PASSAGE == 0)
        passage_starts = window_starts[first_window_idx]
        row_idx = row_idx[first_window_idx]
        passage_lengths = (
            np.diff(first_window_idx, append=len(window_starts)) + window_words - 1
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "text_key": batch["text_key"].take(row_idx),
                "start": (passage_starts - offsets[row_idx]).astype(np.int32),
                "length": passage_lengths.astype(np.int32),
                "anchor": anchors[passage_starts].view(np.int64),
                "digest": hashes.of(passage_starts, passage_lengths).view(np.int64),
            }
        )


class _RangeHashes:
    """Polynomial hashes, modulo 2**64, of any range of a sequence of word hashes."""

    def __init__(self, word_hashes: np.ndarray):
        inverse = pow(_HASH_MULTIPLIER, -1, 2**64)
        self._undo = np.cumprod(np.full(len(word_hashes), inverse, np.uint64))
        powers = np.cumprod(np.full(len(word_hashes), _HASH_MULTIPLIER, np.uint64))
        self._sums = np.append(np.uint64(0), np.cumsum(word_hashes * powers))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._undo[starts]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_passage_texts(documents: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, requests in documents:
        words = text.split()
        for anchor, digest, is_oversized, start, length in (
            request.values() for request in requests
        ):
            yield anchor, doc_id, digest, b" ".join(
                words[start : start + length]
            ), is_oversized


def _factorize_blocks(window_words: int, passages: Iterator[tuple]) -> Iterator[tuple]:
    """Factorize passages against earlier documents. Input must be sorted by anchor and doc id."""
    for anchor, block in groupby(passages, itemgetter(0)):
        reference, pending_passages = Reference(), []
        for _doc_id, doc_passages in groupby(block, itemgetter(1)):
            for words in pending_passages:
                reference.add(words)
            is_first_doc = not pending_passages
            pending_passages = []
            for *_keys, digest, text in doc_passages:
                pending_passages.append(words := text.split())
                if not is_first_doc:
                    for span in _merged(reference.duplicate_spans(words, window_words)):
                        yield anchor, digest, *span


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(documents: pa.StructArray) -> list[tuple]:
    results = []
    for document in documents.to_pylist():
        words = document["words"].split()
        spans = _merged(
            (span["start"], span["end"]) for span in document["spans"] or ()
        )
        bounds = [0, *chain.from_iterable(spans), len(words)]
        retained_runs = [
            words[start:end]
            for start, end in zip(bounds[::2], bounds[1::2])
            if start < end
        ]
        num_removed = len(words) - sum(map(len, retained_runs))
        results.append(
            (len(words), num_removed, spans, b" ".join(map(b" ".join, retained_runs)))
        )
    return results
