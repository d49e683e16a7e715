"""A toxicity classifier that runs a recurrent network over sliding windows of words.

Each word is represented at both the word and the character level. Each level provides a learned
embedding and an *evidence* score: how overrepresented the word, or its most predictive character
n-grams, is in toxic examples. Evidence lets the network learn what to attend to from a few dozen
toxic examples, where embeddings alone would overfit.

Labels are per document. Each window contributes its network score minus a fixed penalty, and a
document is scored by its highest-scoring span of windows. Borderline words therefore add up when
they cluster, and a toxic passage is not diluted by any amount of surrounding clean text.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ordermill.llm import gru
from ordermill.llm.arrays import (
    lengths_to_offsets,
    iter_batch_slices,
    ranges,
    lengths_to_row_indices,
    flatten_texts,
)
from ordermill.llm.words import Lexicon, Words, hash_ngrams

NGRAM_LENGTHS = (3, 4, 5, 6, 8)
# One evidence channel for whole words, plus one per n-gram length.
NUM_CHANNELS = 1 + len(NGRAM_LENGTHS)
WORDS, TRIGRAMS = 0, 1
# Assumed precision of a predictive feature, and the prior log-odds that a feature is predictive.
PREDICTIVE_FEATURE_PRECISION = 0.9
PREDICTIVE_PRIOR_LOG_ODDS = -5.0
# Assumed label noise: the fraction of texts labelled toxic without any toxic content.
UNEXPLAINED_RATE = 0.02
NUM_FOLDS = 10
WINDOWS_PER_BATCH = 512
BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Network and training hyperparameters. Training is deterministic for a given seed."""

    window_words: int = 32
    stride_words: int = 16
    units: int = 8
    embedding_size: int = 4
    embedding_rows: int = 1 << 14
    steps: int = 150
    docs_per_step: int = 32
    rate: float = 0.008
    embedding_rate: float = 0.0001
    seed: int = 0


def _hash_features(words: pa.Array, channel: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one channel's feature hashes and the number of features per word.

    Each word must end in a space. Character n-grams include the spaces around the word.
    """
    hashes = [np.zeros(0, np.uint64)]
    counts = [np.zeros(0, np.int64)]
    for batch in iter_batch_slices(words, BATCH_BYTES):
        if channel == WORDS:
            hashes.append(hash_ngrams(Words(words[batch]).hashes(), [0]))
            counts.append(np.ones(len(hashes[-1]), np.int64))
            continue
        length = NGRAM_LENGTHS[channel - 1]
        padded = " " + flatten_texts(words[batch])[0].tobytes().decode()
        characters = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        spaces = np.flatnonzero(characters == ord(" "))
        counts.append(np.maximum(np.diff(spaces) + 2 - length, 0))
        hashes.append(
            hash_ngrams(characters, range(length))[ranges(spaces[:-1], counts[-1])]
        )
    return np.concatenate(hashes), np.concatenate(counts)


class FeatureEvidence(NamedTuple):
    """Sorted hashes and strengths of the features in one channel that indicate toxicity."""

    hashes: np.ndarray
    strengths: np.ndarray

    def strongest(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each word's maximum feature strength, given the feature count per word."""
        occupied = np.zeros(1 << 20, bool)
        occupied[self.hashes >> 44] = True
        candidates = np.flatnonzero(occupied[(features >> 44).view(np.int64)])
        positions = np.searchsorted(self.hashes, features[candidates]).clip(
            max=len(self.hashes) - 1
        )
        strengths = self.strengths[positions] * (
            self.hashes[positions] == features[candidates]
        )
        max_strengths = np.zeros(len(counts), np.float32)
        np.maximum.at(
            max_strengths, _positions_to_row_indices(candidates, counts), strengths
        )
        return max_strengths


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model, as returned by `fit`."""

    settings: TrainingConfig
    weights: gru.Weights
    evidence: list[FeatureEvidence]


class ToxicityScorer:
    """Scores texts with a model, caching the input vector of each distinct word."""

    def __init__(self, model: ToxicityModel):
        self.model, self.lexicon = model, Lexicon()
        self.inputs = np.zeros((0, model.weights["input"].shape[-1]), np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each non-null text, or 0 if it has no words."""
        words = Words.plain(texts)
        word_ids, num_cached, new_words = self.lexicon.number(words.spelled())
        self.inputs = np.concatenate(
            [self.inputs[:num_cached], self._inputs(new_words)]
        )
        windows = _SlidingWindows(words.counts, self.model.settings)
        logits = windows.logits(self.model.weights, self.inputs.take(word_ids, axis=0))
        return gru.sigmoid(windows.worst_stretches(self.model.weights, logits).logits)

    def _inputs(self, words: pa.Array) -> np.ndarray:
        channels = enumerate(self.model.evidence)
        evidence = [
            lookup.strongest(*_hash_features(words, channel))
            for channel, lookup in channels
        ]
        index = _EmbeddingIndex(words, self.model.settings)
        return np.column_stack(
            [index.embed(self.model.weights, np.arange(len(words))), *evidence]
        )


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    settings: TrainingConfig = TrainingConfig(),
    base_rate: float | None = None,
) -> ToxicityModel:
    """Train a model. `base_rate` is the expected toxic fraction, by default that of the examples.

    If either class is missing, all texts with words get one score, near the observed toxic fraction.
    """
    rng = np.random.default_rng(settings.seed)
    weights = _init_model_weights(settings, rng)
    examples = _TrainingSet(texts, labels, settings)
    class_indices = [np.flatnonzero(examples.toxic == label) for label in (False, True)]
    if not all(map(len, class_indices)):
        weights["output"][:] = 0
        weights["prior"][:] = np.log(
            (2 * len(class_indices[True]) + 1) / (2 * len(class_indices[False]) + 2)
        )
        return ToxicityModel(settings, weights, examples.evidence)

    optimizer = gru.Adam(weights)
    toxic_per_step = max(1, settings.docs_per_step // 4)
    sample_sizes = (settings.docs_per_step - toxic_per_step, toxic_per_step)
    for step in range(settings.steps):
        batch = np.concatenate(
            [rng.choice(*args) for args in zip(class_indices, sample_sizes)]
        )
        lr_scale = min(1, 2 - 2 * step / settings.steps)
        learning_rates = dict.fromkeys(weights, lr_scale * settings.rate)
        learning_rates |= dict.fromkeys(
            ("words", "characters"), lr_scale * settings.embedding_rate
        )
        optimizer.step(examples.gradients(weights, batch), learning_rates)
    base_rate = base_rate or examples.toxic.mean()
    weights["prior"] += np.log(
        base_rate / (1 - base_rate) * sample_sizes[False] / sample_sizes[True]
    )
    return ToxicityModel(settings, weights, examples.evidence)


def _init_model_weights(
    settings: TrainingConfig, rng: np.random.Generator
) -> gru.Weights:
    """Initialize weights randomly, except for one unit per direction that passes evidence through.

    Attention and output initially favour that unit, and a window without evidence scores below its
    penalty. The highest-scoring span therefore carries a training signal from the first step.
    """
    units = settings.units
    weights = gru.init_weights(2 * settings.embedding_size + NUM_CHANNELS, units, rng)
    weights["input"][:, 2 * units, -NUM_CHANNELS:] = 1 / NUM_CHANNELS
    weights["query"][::units], weights["output"][::units], weights["bias"][:] = 6, 6, -3
    weights |= {"window_cost": np.float32([0.3]), "prior": np.float32([-4])}
    for table in ("words", "characters"):
        weights[table] = np.zeros(
            (settings.embedding_rows, settings.embedding_size), np.float32
        )
    return weights


class _ScoredSpans(NamedTuple):
    """The logit, first window and window count of each text's highest-scoring span."""

    logits: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


class _SlidingWindows:
    """Overlapping windows over texts with the given word counts, padded at both ends of each text."""

    def __init__(self, word_counts: np.ndarray, settings: TrainingConfig):
        stride = settings.stride_words
        overlap = settings.window_words - settings.stride_words
        counts = np.where(word_counts > 0, (word_counts + overlap - 1) // stride + 1, 0)
        self.texts = lengths_to_row_indices(counts)
        self.bounds = lengths_to_offsets(counts)
        positions = (
            ranges(0, counts) * stride
            - overlap
            + np.arange(settings.window_words)[:, None]
        )
        self.present = (positions >= 0) & (positions < word_counts[self.texts])
        self.places = (
            lengths_to_offsets(word_counts)[self.texts] + positions * self.present
        )

    def run(
        self, weights: gru.Weights, inputs: np.ndarray, batch: np.ndarray | slice
    ) -> gru.ForwardPass:
        return gru.ForwardPass(
            weights, inputs.take(self.places[:, batch], axis=0), self.present[:, batch]
        )

    def logits(self, weights: gru.Weights, inputs: np.ndarray) -> np.ndarray:
        logits = np.zeros(len(self.texts))
        for start in range(0, len(logits), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            logits[batch] = self.run(weights, inputs, batch).logits
        return logits

    def worst_stretches(self, weights: gru.Weights, logits: np.ndarray) -> _ScoredSpans:
        """Find the non-empty maximum subarray of penalized window scores in each text."""
        scores = np.logaddexp(0, logits) - np.abs(weights["window_cost"])
        num_texts = len(self.bounds) - 1
        spans = _ScoredSpans(
            np.full(num_texts, -np.inf),
            np.zeros(num_texts, int),
            np.zeros(num_texts, int),
        )
        for i in np.flatnonzero(np.diff(self.bounds)):
            text_scores = scores[self.bounds[i] : self.bounds[i + 1]]
            inclusive_sums = text_scores.cumsum()
            exclusive_sums = inclusive_sums - text_scores
            last = (inclusive_sums - np.minimum.accumulate(exclusive_sums)).argmax()
            first = exclusive_sums[: last + 1].argmin()
            spans.logits[i] = (
                weights["prior"][0] + inclusive_sums[last] - exclusive_sums[first]
            )
            spans.firsts[i], spans.counts[i] = self.bounds[i] + first, last + 1 - first
        return spans


class _EmbeddingIndex:
    """Maps each word to embedding table rows: one for the word and one per character trigram."""

    def __init__(self, words: pa.Array, settings: TrainingConfig):
        trigrams, self.counts = _hash_features(words, TRIGRAMS)
        self.own = (_hash_features(words, WORDS)[0] % settings.embedding_rows).astype(
            np.int32
        )
        self.trigrams = (trigrams % settings.embedding_rows).astype(np.int32)
        self.starts = lengths_to_offsets(self.counts)

    def embed(self, weights: gru.Weights, words: np.ndarray) -> np.ndarray:
        rows, counts = self._trigrams_of(words)
        sums = np.add.reduceat(
            weights["characters"].take(rows, axis=0), lengths_to_offsets(counts)[:-1]
        )
        means = sums / counts[:, None].astype(np.float32)
        return np.column_stack([weights["words"][self.own[words]], means])

    def gradients(
        self, weights: gru.Weights, words: np.ndarray, grad_output: np.ndarray
    ) -> gru.Weights:
        grad_words, grad_means = np.split(grad_output, 2, axis=1)
        rows, counts = self._trigrams_of(words)
        grad_trigrams = np.repeat(grad_means / counts[:, None], counts, axis=0)
        return {
            "words": _sum_by_group(self.own[words], grad_words, len(weights["words"])),
            "characters": _sum_by_group(
                rows, grad_trigrams, len(weights["characters"])
            ),
        }

    def _trigrams_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.trigrams[ranges(self.starts[words], self.counts[words])],
            self.counts[words],
        )


class _TrainingSet:
    """Training texts encoded as word IDs, with out-of-fold evidence features."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, settings: TrainingConfig):
        self.settings = settings
        vocabulary, self.numbers, self.counts, self.toxic = _encode_training_texts(
            texts, labels
        )
        self.bounds = lengths_to_offsets(self.counts)
        self.evidence, self.unbiased = self._weigh(vocabulary)
        self.rows = _EmbeddingIndex(vocabulary, settings)

    def _weigh(self, vocabulary: pa.Array) -> tuple[list[FeatureEvidence], np.ndarray]:
        """Compute evidence over all examples, and out-of-fold evidence for each word occurrence.

        Including a text's own label would leak the target and overstate evidence relative to new texts.
        """
        folds = (np.argsort(np.argsort(self.toxic, kind="stable")) % NUM_FOLDS).astype(
            np.int8
        )
        fold_doc_freqs = np.zeros(
            (NUM_FOLDS, 2, len(vocabulary)), np.min_scalar_type(len(folds))
        )
        for i, text_word_ids in enumerate(np.split(self.numbers, self.bounds[1:])[:-1]):
            fold_doc_freqs[folds[i], int(self.toxic[i]), text_word_ids] += 1
        doc_freqs = fold_doc_freqs.sum(axis=0, dtype=float)
        word_folds = np.repeat(folds, self.counts)

        evidence = []
        out_of_fold = np.zeros((len(self.numbers), NUM_CHANNELS), np.float16)
        for channel in range(NUM_CHANNELS):
            features, words = _select_candidate_features(
                *_hash_features(vocabulary, channel), doc_freqs
            )
            hashes, feature_ids = np.unique(features, return_inverse=True)
            strengths = _compute_feature_strengths(feature_ids, words, doc_freqs)
            evidence.append(
                FeatureEvidence(hashes[strengths > 0], strengths[strengths > 0])
            )
            for fold in range(NUM_FOLDS):
                strengths = _compute_feature_strengths(
                    feature_ids, words, doc_freqs - fold_doc_freqs[fold]
                )
                max_strengths = np.zeros(len(vocabulary), np.float32)
                np.maximum.at(max_strengths, words, strengths[feature_ids])
                out_of_fold[word_folds == fold, channel] = max_strengths[
                    self.numbers[word_folds == fold]
                ]
        return evidence, out_of_fold

    def gradients(self, weights: gru.Weights, batch: np.ndarray) -> gru.Weights:
        """Backpropagate a batch's log loss through each example's highest-scoring span."""
        positions = ranges(self.bounds[batch], self.counts[batch])
        words, inverse = np.unique(self.numbers[positions], return_inverse=True)
        inputs = np.column_stack(
            [self.rows.embed(weights, words)[inverse], self.unbiased[positions]]
        )
        windows = _SlidingWindows(self.counts[batch], self.settings)
        spans = windows.worst_stretches(weights, windows.logits(weights, inputs))

        probs = gru.sigmoid(spans.logits)
        posteriors = probs / (probs + UNEXPLAINED_RATE * (1 - probs))
        errors = ((probs - self.toxic[batch] * posteriors) / len(batch)).astype(
            np.float32
        )
        gradients = {
            "prior": errors.sum(keepdims=True),
            "window_cost": -np.sign(weights["window_cost"])
            * float(errors @ spans.counts),
        }
        span_windows = ranges(spans.firsts, spans.counts)
        grad_words = 0
        for chunk in np.array_split(
            span_windows, len(span_windows) // WINDOWS_PER_BATCH + 1
        ):
            forward = windows.run(weights, inputs, chunk)
            grad_weights, grad_inputs = forward.gradients(
                errors[windows.texts[chunk]] * gru.sigmoid(forward.logits)
            )
            gradients |= {
                name: gradients.get(name, 0) + grad
                for name, grad in grad_weights.items()
            }
            grad_embeddings = grad_inputs.reshape(-1, inputs.shape[1])[
                :, :-NUM_CHANNELS
            ]
            grad_words += _sum_by_group(
                inverse[windows.places[:, chunk]].ravel(), grad_embeddings, len(words)
            )
        return gradients | self.rows.gradients(weights, words, grad_words)


def _encode_training_texts(
    texts: pa.Array, labels: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and the texts' concatenated word IDs, word counts and labels.

    Near-duplicates would make their rare words look predictive. Deduplicating on the label and the
    MinHash of word trigrams removes most of them. Texts without words are dropped.
    """
    lexicon = Lexicon(np.inf)
    vocabulary = [pa.array([], pa.binary())]
    unique_texts = {}
    for batch in iter_batch_slices(texts, BATCH_BYTES):
        words = Words.plain(texts[batch])
        encoding = lexicon.number(words.spelled())
        vocabulary.append(encoding.new)
        encoded_texts = np.split(encoding.numbers, words.bounds[1:-1])
        trigram_hashes = np.split(
            hash_ngrams(words.hashes(), range(3)), words.bounds[1:-1]
        )
        for word_ids, hashes, label in zip(
            encoded_texts, trigram_hashes, labels[batch]
        ):
            if len(word_ids):
                unique_texts.setdefault(
                    (hashes[: max(1, len(word_ids) - 2)].min(), label), word_ids
                )
    return (
        pa.concat_arrays(vocabulary),
        np.concatenate([np.zeros(0, np.int32), *unique_texts.values()]),
        np.array([len(word_ids) for word_ids in unique_texts.values()], np.int64),
        np.array([label for _, label in unique_texts], bool),
    )


def _select_candidate_features(
    features: np.ndarray, counts: np.ndarray, doc_freqs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that could be evidence in any fold, along with their word IDs.

    Features are processed one hash bucket at a time to keep each sort small.
    """
    selected = []
    buckets = features.astype(np.uint8) >> 4
    for bucket in range(16):
        indices = np.flatnonzero(buckets == bucket)
        feature_ids, words = np.unique(features[indices], return_inverse=True)[
            1
        ], _positions_to_row_indices(indices, counts)
        clean, toxic = (np.bincount(feature_ids, freqs[words]) for freqs in doc_freqs)
        selected.append(indices[((toxic > 1) & (2 * toxic > clean))[feature_ids]])
    indices = np.concatenate(selected)
    return features[indices], _positions_to_row_indices(indices, counts)


def _positions_to_row_indices(positions: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.cumsum(counts), positions, "right")


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, group_count: int) -> np.ndarray:
    sums = [np.bincount(groups, column, group_count) for column in rows.T]
    return np.column_stack(sums).astype(np.float32)


def _compute_feature_strengths(
    feature_ids: np.ndarray, words: np.ndarray, doc_freqs: np.ndarray
) -> np.ndarray:
    """Return the damped log-odds that each feature is predictive, clipped below at 0.

    `doc_freqs` holds each word's document frequency in clean and in toxic texts.
    """
    clean, toxic = (np.bincount(feature_ids, freqs[words]) for freqs in doc_freqs)
    base_rate = min(
        (doc_freqs[1].sum() + 1) / (doc_freqs.sum() + 2), PREDICTIVE_FEATURE_PRECISION
    )
    log_odds = (
        PREDICTIVE_PRIOR_LOG_ODDS
        + toxic * np.log(PREDICTIVE_FEATURE_PRECISION / base_rate)
        + clean * np.log((1 - PREDICTIVE_FEATURE_PRECISION) / (1 - base_rate))
    )
    return np.log1p(np.maximum(log_odds, 0) / 4).astype(np.float32)
