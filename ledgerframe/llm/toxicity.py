"""Toxicity scoring with a chain of linear classifiers (Read et al., 2011).

Categories are predicted in order. Each logistic model takes the text's cue terms and the
probabilities of all earlier categories as features. Training uses out-of-fold probabilities, so
later models weight earlier ones by their performance on held-out texts.

Terms are lowercase words, runs of symbols, and their stems. Spark counts them in a bounded sample
of labelled documents and selects the cues: terms far more frequent within some category than
outside it. Only the sample's cue counts are collected to the driver for fitting. Scoring covers
each full text, plus overlapping windows of long texts, and requires no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    when,
    xxhash64,
)

from ledgerframe.llm.batches import apply_batched, lengths_to_offsets, strings
from ledgerframe.llm.text import text_key, whole_text
from ledgerframe.sources.scratch import StagingArea, materialize

_TOKEN_PATTERN = re.compile(r"(?<!\w)\w+|(?<![^\w\s])[^\w\s]{2,}")
_STEM_LENGTHS = range(3, 9)
# Cue id 0 is the empty stem. It matches every word, so it acts as the text length feature.
_ANY_WORD = 0
_FIT_STEPS = 300
# Windows overlap by 50%, so any passage of up to half this length fits entirely in one window.
_WINDOW_WORDS = 400
_CUE_STRENGTHS_TYPE = pa.list_(pa.struct({"cue": pa.int32(), "strength": pa.float64()}))


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and limits on the data collected to the driver."""

    max_documents: int = 30_000
    max_cues: int = 20_000
    folds: int = 5
    # Cue thresholds: in-category to out-of-category frequency ratio, and number of positive texts.
    min_lift: float = 5.0
    min_texts: int = 5
    penalty: float = 1.0


@dataclass(frozen=True)
class _CueMatches:
    """A text's word count, its matched cue ids in order, and the word position of each match."""

    words: int
    cues: list[int]
    places: list[int]

    def spans(self) -> list[tuple[int, int]]:
        """Return the full-text span and each window in which more than one word matches a cue.

        Long texts contain isolated matches by chance, so those count only toward the full text.
        """
        last_start = self.words - _WINDOW_WORDS
        starts = (
            [*range(0, last_start, _WINDOW_WORDS // 2), last_start]
            if last_start > 0
            else []
        )
        windows = [(start, start + _WINDOW_WORDS) for start in starts]
        passages = [
            span for span in windows if len(set(self.places[self._within(*span)])) > 1
        ]
        return [(0, self.words), *passages]

    def strengths(self, start: int, stop: int) -> list[tuple[int, float]]:
        """Return a span's (cue id, strength) pairs: counts normalized by the length's square root.

        One occurrence in 90 words has strength 1; in a long span its strength is negligible.
        """
        counts = Counter(self.cues[self._within(start, stop)])
        counts[_ANY_WORD] = stop - start
        scale = 10 / (stop - start + 10) ** 0.5
        return [(cue, scale * count) for cue, count in sorted(counts.items())]

    def _within(self, start: int, stop: int) -> slice:
        return slice(bisect_left(self.places, start), bisect_left(self.places, stop))


@dataclass(frozen=True)
class _SparseCueMatrix:
    """Cue strengths for ``count`` texts, as a sparse matrix in coordinate (COO) format."""

    count: int
    text: np.ndarray
    cue: np.ndarray
    strength: np.ndarray

    @classmethod
    def of(cls, cue_lists: pa.ListArray) -> _SparseCueMatrix:
        row_idx = np.repeat(
            np.arange(len(cue_lists)), cue_lists.value_lengths().to_numpy()
        )
        return cls(
            len(cue_lists),
            row_idx,
            *(field.to_numpy() for field in cue_lists.flatten().flatten()),
        )

    def where(self, mask: np.ndarray) -> _SparseCueMatrix:
        return _SparseCueMatrix(
            self.count, self.text[mask], self.cue[mask], self.strength[mask]
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression model for a single category."""

    cue_weights: np.ndarray
    # The intercept, followed by the weights of the earlier categories' probabilities.
    chain_weights: np.ndarray

    def predict(
        self, features: _SparseCueMatrix, chain_features: np.ndarray
    ) -> np.ndarray:
        """Predict each text's probability.

        ``chain_features`` is a column of ones followed by the earlier categories' probabilities.
        """
        weighted = self.cue_weights[features.cue] * features.strength
        cue_logits = np.bincount(features.text, weighted, features.count)
        return 0.5 + 0.5 * np.tanh(
            (cue_logits + chain_features @ self.chain_weights) / 2
        )


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain: a mapping of cue terms to ids, and one classifier per category, in order."""

    cues: dict[str, int]
    links: dict[str, CategoryClassifier]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities. Null text is scored as an empty string.

        Each is the maximum over the full text and its windows, so surrounding clean text cannot
        dilute a toxic passage.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            spans_by_text = [
                [matches.strengths(*span) for span in matches.spans()]
                for matches in _find_cue_matches(self.cues, texts)
            ]
            features = _SparseCueMatrix.of(
                pa.array(
                    [span for spans in spans_by_text for span in spans],
                    _CUE_STRENGTHS_TYPE,
                )
            )
            chain_features = np.ones((features.count, 1))
            for classifier in self.links.values():
                chain_features = np.column_stack(
                    [chain_features, classifier.predict(features, chain_features)]
                )
            max_probs = np.maximum.reduceat(
                chain_features, lengths_to_offsets(list(map(len, spans_by_text)))[:-1]
            )
            return pa.StructArray.from_arrays(list(max_probs.T[1:]), list(self.links))

        schema = ", ".join(f"`{category}` double" for category in self.links)
        return apply_batched(predict_batch, whole_text(text), schema)


def fit_chain(
    docs_df: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a chain over ``categories``, which are 0/1 columns of ``labels_df``, joined on ``doc_id``.

    At most ``config.max_documents`` labelled documents are used, sampled by a hash of their id.
    Identical texts are deduplicated, and conflicting labels resolve to the maximum. A null label
    excludes the text from that category only, and null ids never match. A category with no positive
    examples, as with empty input, is predicted negative. Other columns are ignored.
    """
    label_cols = [f"label_{i}" for i in range(len(categories))]
    max_labels = [F.max(label_col).alias(label_col) for label_col in label_cols]
    targets_df = labels_df.select(
        "doc_id", *((labels_df[name].cast("int") > 0) for name in categories)
    )
    targets_df = (
        targets_df.toDF("doc_id", *label_cols)
        .dropna(subset="doc_id")
        .dropna("all", subset=label_cols)
    )
    doc_labels_df = (
        targets_df.groupBy("doc_id")
        .agg(*max_labels)
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
    )
    # The limit bounds the size of the broadcast below.
    sample_df = materialize(
        doc_labels_df.orderBy(xxhash64("doc_id")).limit(config.max_documents)
    ).frame
    labelled_df = docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")

    with StagingArea(docs_df.sparkSession) as staging:
        texts_df = staging.keep(
            labelled_df.groupBy(text_key("text").alias("key"), "text").agg(*max_labels)
        )
        cues = _select_cues(texts_df, label_cols, config)
        cue_strengths = apply_batched(
            partial(_extract_cue_features, cues),
            whole_text("text"),
            "array<struct<cue:int,strength:double>>",
        )
        targets = (col(label_col).cast("int") for label_col in label_cols)
        train_df = texts_df.select("key", cue_strengths.alias("cues"), *targets)
        table = train_df.orderBy("key").limit(config.max_documents).toArrow()

    features = _SparseCueMatrix.of(table["cues"].combine_chunks())
    fold_ids = table["key"].to_numpy() % config.folds
    chain_features = np.ones((len(table), 1))
    classifiers = {}
    for category, label_col in zip(categories, label_cols):
        fit = partial(
            _fit_category_classifier, features, len(cues), chain_features, config
        )
        target = table[label_col].fill_null(-1).to_numpy()
        classifiers[category], out_of_fold = fit(target), np.zeros(len(table))
        for fold in range(config.folds if len(classifiers) < len(categories) else 0):
            fold_model = fit(np.where(fold_ids == fold, -1, target))
            np.copyto(
                out_of_fold,
                fold_model.predict(features, chain_features),
                where=fold_ids == fold,
            )
        chain_features = np.column_stack([chain_features, out_of_fold])
    return ClassifierChain(cues, classifiers)


def score_toxicity(
    docs_df: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``probabilities`` struct and ``is_toxic`` flag, replacing columns of those names.

    A ``text`` is toxic if the probability of any ``reject`` category exceeds ``threshold``. Rows
    are scored independently, so duplicates, null ids and empty input need no special handling.
    """
    scored_df = docs_df.withColumn("probabilities", chain.probabilities("text"))
    max_prob = array_max(
        array(*(col("probabilities")[category] for category in reject))
    )
    return scored_df.withColumn("is_toxic", max_prob > threshold)


def _word_and_stems(word: str) -> set[str]:
    """Return the word, terminated by a space, and its prefix stems."""
    terminated = f"{word} "
    return {terminated, *(terminated[:length] for length in _STEM_LENGTHS)}


def _distinct_words(texts: pa.Array) -> list[list[str]]:
    return [list(set(_TOKEN_PATTERN.findall(text.lower()))) for text in strings(texts)]


def _extract_cue_features(cues: dict[str, int], texts: pa.Array) -> pa.ListArray:
    """Return the (cue id, strength) pairs for each full text."""
    strengths = [
        matches.strengths(0, matches.words)
        for matches in _find_cue_matches(cues, texts)
    ]
    return pa.array(strengths, _CUE_STRENGTHS_TYPE)


def _find_cue_matches(cues: dict[str, int], texts: pa.Array) -> Iterator[_CueMatches]:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for cue in cues:
        automaton.add_word(cue.rstrip())
    automaton.make_automaton()

    for text in map(str.lower, strings(texts)):
        cue_ids = []
        positions = []
        word_idx = 0
        char_offset = 0
        matches = automaton.iter(text) if len(automaton) else ()
        for start in sorted({end_idx + 1 - length for end_idx, length in matches}):
            if token_match := _TOKEN_PATTERN.match(text, start):
                word_idx += len(text[char_offset : start + 1].split()) - 1
                char_offset = start
                cue_ids += [
                    cues[term]
                    for term in _word_and_stems(token_match[0])
                    if term in cues
                ]
                positions += [word_idx] * (len(cue_ids) - len(positions))
        yield _CueMatches(
            word_idx + len(text[char_offset:].split()), cue_ids, positions
        )


def _excess_lift(
    pos_freq, neg_freq, num_positives: int, num_negatives: int, config: TrainingConfig
):
    """Return a term's smoothed lift divided by ``min_lift``. Accepts columns or NumPy arrays."""
    return (
        pos_freq
        * (num_negatives + 1.0)
        / ((neg_freq + 0.5) * (config.min_lift * max(num_positives, 1)))
    )


def _select_cues(
    texts: DataFrame, label_cols: list[str], config: TrainingConfig
) -> dict[str, int]:
    """Select the most frequent terms that qualify as a cue for any category and assign them ids.

    Document frequency is computed per word; a stem's frequency is the sum over its words.
    """
    class_filters = {f"in_{label_col}": col(label_col) for label_col in label_cols}
    class_filters |= {f"out_{label_col}": ~col(label_col) for label_col in label_cols}
    count_exprs = [
        count_if(condition).alias(name) for name, condition in class_filters.items()
    ]
    totals = texts.agg(*count_exprs).first()

    words = apply_batched(_distinct_words, whole_text("text"), "array<string>")
    words_df = texts.select(*label_cols, words.alias("words")).withColumn(
        "word", explode("words")
    )
    terminated = concat("word", lit(" "))
    terms = array_distinct(
        array(terminated, *(terminated.substr(1, length) for length in _STEM_LENGTHS))
    )
    word_counts_df = (
        words_df.groupBy("word").agg(*count_exprs).withColumn("term", explode(terms))
    )
    term_counts_df = word_counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in class_filters)
    )
    support = [lit(0)]
    for pos_col, neg_col in (
        (f"in_{label_col}", f"out_{label_col}") for label_col in label_cols
    ):
        class_sizes = totals[pos_col], totals[neg_col]
        lift = _excess_lift(col(pos_col), col(neg_col), *class_sizes, config)
        support.append(when(lift >= 1, col(pos_col)))
    support_df = term_counts_df.select("term", greatest(*support).alias("support"))
    ranked_df = support_df.where(col("support") >= config.min_texts).orderBy(
        desc("support"), "term"
    )
    cues = ["", *(row.term for row in ranked_df.take(config.max_cues))]
    return {cue: cue_id for cue_id, cue in enumerate(cues)}


def _fit_category_classifier(
    features: _SparseCueMatrix,
    num_cues: int,
    chain_features: np.ndarray,
    config: TrainingConfig,
    target: np.ndarray,
) -> CategoryClassifier:
    """Fit class-balanced logistic regression by projected Adam on texts with ``target`` 0 or 1.

    Cues are reselected using only these texts. Each cue's weight is a shared multiple of its log
    lift plus a regularized per-cue term, so a cue that always co-occurred with others in training
    still contributes on its own. The mean cue contribution per word of negative text is subtracted
    so that length alone does not raise the score.
    """
    pos_freq, neg_freq = (
        np.bincount(features.cue[target[features.text] == label], minlength=num_cues)
        for label in (1, 0)
    )
    num_positives = np.count_nonzero(target == 1)
    num_negatives = np.count_nonzero(target == 0)
    lift = _excess_lift(pos_freq, neg_freq, num_positives, num_negatives, config)
    is_cue = (lift >= 1) & (pos_freq >= config.min_texts)
    neg_strengths = np.bincount(
        features.cue, (target[features.text] == 0) * features.strength, num_cues
    )
    features = features.where(is_cue[features.cue] & (target[features.text] >= 0))
    log_lift = np.log(np.where(is_cue, lift, 1))
    sample_weights = np.select(
        [target == 1, target == 0], [(num_negatives + 1) / (num_positives + 1), 1]
    )

    weights, first_moment, second_moment = np.zeros(
        (3, num_cues + 1 + chain_features.shape[1])
    )
    residual_weights, lift_weight, chain_weights = np.split(
        weights, [num_cues, num_cues + 1]
    )
    chain_weights[0] = np.log((num_positives + 0.01) / (num_negatives + 1))
    for step in range(1, _FIT_STEPS + 1):
        predicted = CategoryClassifier(
            residual_weights + lift_weight * log_lift, chain_weights
        ).predict(features, chain_features)
        error = sample_weights * (predicted - target)
        cue_gradient = np.bincount(
            features.cue, error[features.text] * features.strength, num_cues
        )
        gradient = np.concatenate(
            [cue_gradient, [cue_gradient @ log_lift], error @ chain_features]
        )
        gradient += config.penalty * np.concatenate(
            [1 + residual_weights, [0, 0], chain_weights[1:] / 10]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        weights -= (
            0.3
            * (1 - step / _FIT_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        np.maximum(weights[: num_cues + 1], 0, out=weights[: num_cues + 1])
    cue_weights = residual_weights + lift_weight * log_lift
    cue_weights[_ANY_WORD] = -(cue_weights @ neg_strengths) / max(
        neg_strengths[_ANY_WORD], 1
    )
    return CategoryClassifier(cue_weights, chain_weights)
