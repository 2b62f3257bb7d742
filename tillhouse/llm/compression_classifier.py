"""Toxicity classifier that compares compressed sizes under a toxic and a non-toxic zstandard dictionary.

Labels are document-level, and most words in a toxic document are benign. The toxic dictionary is therefore
trained only on discriminative words, and each word is compressed separately: in a longer window, the few
bytes saved on a toxic word are lost in the noise of random matches. A document is scored by how many of its
words reach each of several savings thresholds. The threshold weights are calibrated on out-of-fold
documents, which the dictionaries were not trained on.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tillhouse.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    rabin_karp,
    split_words,
    texts_to_bytes,
    bytes_to_texts,
)

# Fractions of a word's compressible bytes saved by the toxic dictionary relative to the non-toxic one.
THRESHOLDS = (0.3, 0.5, 0.6, 0.7, 0.8, 0.85)
_PASSAGE_WORDS = 128
# Features saturate at this many hits per passage, and at this hit rate over all words.
_SATURATION_HITS = 4
_SATURATION_SHARE = 0.03
# Added to the word count so that a single hit in a short text does not produce an extreme hit rate.
_SMOOTHING_WORDS = 30

# A stem (word prefix) indicates toxicity if it meets both the minimum lift and log-likelihood ratio.
_STEM_LENGTHS = range(3, 13)
_STEM_LIFT = 15
_STEM_EVIDENCE = 7
_WORD_LIFT = 3

_DICTIONARY_BYTES = 128 * 2**10
_TRAINING_WINDOWS = 100_000
_COMPRESSION_LEVEL = 6
# Zstandard skips matching near the end of its input, and stores the input uncompressed if the gain is too small.
_PADDING = bytes(32)
_DICTIONARY_END = b"\xff" * 8

_FOLDS = 4
_L2_PENALTY = 0.1
_MAX_ITERATIONS = 200

_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes
    # Compressed length of a word that is fully contained in the dictionary.
    overhead: int

    def savings(self, words: np.ndarray) -> np.ndarray:
        """Return each word's relative size reduction under the toxic versus the non-toxic dictionary, in [-1, 1]."""
        lengths = [
            _compressed_lengths(dictionary, words)
            for dictionary in (self.toxic, self.ordinary)
        ]
        toxic_sizes, ordinary_sizes = np.maximum(np.subtract(lengths, self.overhead), 0)
        return (ordinary_sizes - toxic_sizes) / (
            np.maximum(ordinary_sizes, toxic_sizes) + 1
        )


@dataclass(frozen=True)
class CompressionClassifier:
    """Fitted toxicity model. Without examples of both classes, `dictionaries` is None and all scores are equal."""

    dictionaries: Dictionaries | None
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            _extract_features(_tokenize(texts), self.dictionaries) @ self.weights
            + self.bias
        )


def fit_classifier(
    texts: pa.Array, toxic: np.ndarray, oversampling: float = 1.0
) -> CompressionClassifier:
    """Fit a classifier on a sample in which the odds of the toxic class are `oversampling` times the true odds."""
    words = _tokenize(texts)
    trainer = _DictionaryTrainer(words, toxic)
    folds = np.array(
        [zlib.crc32(text.as_buffer()) % _FOLDS for text in texts.fill_null("")], int
    )
    features = np.zeros((len(texts), 2 * len(THRESHOLDS)))
    for fold in range(_FOLDS):
        features[folds == fold] = _extract_features(
            _select_texts(words, folds == fold), trainer.dictionaries(folds != fold)
        )
    weights, bias = _calibrate(features, toxic)
    return CompressionClassifier(
        trainer.dictionaries(np.ones(len(texts), bool)),
        weights,
        bias - np.log(oversampling),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    content, offsets = texts_to_bytes(pc.utf8_lower(texts))
    return split_words(bytes_to_texts(_PUNCTUATION_TO_SPACE[content], offsets))


def _select_texts(words: TokenizedTexts, text_mask: np.ndarray) -> TokenizedTexts:
    used_codes, codes = np.unique(
        words.codes[np.repeat(text_mask, words.counts)], return_inverse=True
    )
    return TokenizedTexts(
        words.vocabulary.take(used_codes),
        codes,
        counts_to_offsets(words.counts[text_mask]),
    )


def _extract_features(
    words: TokenizedTexts, dictionaries: Dictionaries | None
) -> np.ndarray:
    """Compute two features per text and threshold, scaled to [0, 1]: maximum hits in any passage, and hit rate."""
    num_texts = len(words.counts)
    if dictionaries is None:
        return np.zeros((num_texts, 2 * len(THRESHOLDS)))
    savings = dictionaries.savings(words.spellings())[words.codes]
    columns = []
    for threshold in THRESHOLDS:
        hits = np.flatnonzero(savings >= threshold)
        text_indices = np.searchsorted(words.bounds, hits, "right") - 1
        passage_ends = np.minimum(hits + _PASSAGE_WORDS, words.bounds[text_indices + 1])
        max_hits = np.zeros(num_texts, np.int64)
        np.maximum.at(
            max_hits,
            text_indices,
            np.searchsorted(hits, passage_ends) - np.arange(len(hits)),
        )
        hit_rates = np.bincount(text_indices, minlength=num_texts) / (
            words.counts + _SMOOTHING_WORDS
        )
        columns += [
            np.minimum(max_hits / _SATURATION_HITS, 1),
            np.sqrt(np.minimum(hit_rates / _SATURATION_SHARE, 1)),
        ]
    return np.column_stack(columns)


class _DictionaryTrainer:
    """Trains dictionaries on any subset of a labelled sample."""

    def __init__(self, words: TokenizedTexts, toxic: np.ndarray):
        self._words = words
        self._toxic = toxic
        self._spellings = words.spellings()
        terminated_words = pa.array(self._spellings + b" ", pa.large_binary()).cast(
            pa.large_string()
        )
        stems = (
            pc.utf8_slice_codeunits(terminated_words, 0, length)
            for length in _STEM_LENGTHS
        )
        self._stems = [stem.dictionary_encode().indices.to_numpy() for stem in stems]
        positions = np.arange(len(words.codes))
        word_hashes = words.vocabulary_hashes()[0][words.codes]
        self._contexts = rabin_karp(
            word_hashes,
            np.maximum(positions - 1, 0),
            np.minimum(positions + 2, len(positions)),
        )

    def dictionaries(self, text_mask: np.ndarray) -> Dictionaries | None:
        toxic_counts, ordinary_counts = (
            self._uses(text_mask & class_mask)
            for class_mask in (self._toxic, ~self._toxic)
        )
        if not (toxic_counts.any() and ordinary_counts.any()):
            return None
        is_discriminative = self._telling_words(toxic_counts, ordinary_counts)
        if not is_discriminative.any():
            return None
        toxic_dictionary = _train_dictionary(
            self._spellings[is_discriminative], toxic_counts[is_discriminative]
        )
        overhead = np.median(
            _compressed_lengths(toxic_dictionary, self._spellings[is_discriminative])
        )
        return Dictionaries(
            toxic_dictionary,
            _train_dictionary(self._spellings, ordinary_counts),
            int(overhead),
        )

    def _uses(self, text_mask: np.ndarray) -> np.ndarray:
        """Count each word's distinct trigram contexts, so that duplicated passages count only once."""
        token_mask = np.repeat(text_mask, self._words.counts)
        _, first_indices = np.unique(self._contexts[token_mask], return_index=True)
        return np.bincount(
            self._words.codes[token_mask][first_indices], minlength=len(self._spellings)
        )

    def _telling_words(
        self, toxic_counts: np.ndarray, ordinary_counts: np.ndarray
    ) -> np.ndarray:
        prior = toxic_counts.sum() / (toxic_counts.sum() + ordinary_counts.sum())
        odds = prior / (1 - prior)
        has_toxic_stem = np.zeros(len(toxic_counts), bool)
        for stems in self._stems:
            stem_toxic, stem_ordinary = np.bincount(stems, toxic_counts), np.bincount(
                stems, ordinary_counts
            )
            stem_total = np.maximum(stem_toxic + stem_ordinary, 1)
            log_likelihood_ratio = sum(
                observed * np.log(np.maximum(observed, 1) / expected)
                for observed, expected in (
                    (stem_toxic, stem_total * prior),
                    (stem_ordinary, stem_total * (1 - prior)),
                )
            )
            has_toxic_stem |= (
                (stem_toxic >= _STEM_LIFT * odds * stem_ordinary)
                & (log_likelihood_ratio >= _STEM_EVIDENCE)
            )[stems]
        return has_toxic_stem & (toxic_counts > _WORD_LIFT * odds * ordinary_counts)


def _train_dictionary(words: np.ndarray, counts: np.ndarray) -> bytes:
    # Dampen the counts so that the most frequent words do not dominate the sample.
    probs = np.sqrt(counts) / np.sqrt(counts).sum()
    samples = [
        b" %b " % word
        for word in np.random.default_rng(0).choice(words, _TRAINING_WINDOWS, p=probs)
    ]
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=64, d=6, split_point=1.0, level=_COMPRESSION_LEVEL
    )
    return dictionary.as_bytes() + _DICTIONARY_END


def _compressed_lengths(dictionary: bytes, words: np.ndarray) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=2 * len(_PADDING),
        dict_size=len(dictionary),
        strategy=zstandard.STRATEGY_LAZY2,
        search_log=6,
        min_match=4,
        write_content_size=False,
    )
    # Load as raw content: each dictionary's own entropy tables would bias it towards certain letters.
    raw_dictionary = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=raw_dictionary, compression_params=parameters
    )
    return np.array(
        [len(compressor.compress(b" %b %b" % (word, _PADDING))) for word in words],
        np.int64,
    )


def _calibrate(features: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights, so that a hit can never lower the toxicity score."""
    # Pseudo-observations labelled 0, 0 and 0.5 keep the fit finite and favour non-toxic when there is no data.
    features = np.vstack([features, np.zeros((3, features.shape[1]))])
    toxic = np.append(toxic, [0, 0, 0.5])
    weights, bias = np.zeros(features.shape[1]), 0.0
    for _ in range(_MAX_ITERATIONS):
        for index, column in enumerate(features.T):
            probs = _sigmoid(features @ weights + bias)
            gradient = column @ (probs - toxic) + _L2_PENALTY * weights[index]
            step = gradient / (column**2 @ (probs * (1 - probs)) + _L2_PENALTY)
            weights[index] = max(weights[index] - np.clip(step, -1, 1), 0)
        probs = _sigmoid(features @ weights + bias)
        bias -= np.clip((probs - toxic).sum() / (probs * (1 - probs)).sum(), -1, 1)
    return weights, float(bias)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
