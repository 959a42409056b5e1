"""A linear-chain conditional random field over the words of a text, with hashed orthographic features."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle, islice, pairwise

import numpy as np

from tagpulse.llm.arrays import (
    GOLDEN_RATIO_64,
    KeyIndex,
    expand_groups,
    mix64,
    group_offsets,
    top_bits,
)
from tagpulse.llm.words import (
    WHITESPACE_DELIMITED,
    WordBatch,
    sliding_uint64_view,
    low_bytes,
)

FEATURE_BITS = 17
AFFIX_BYTES = (3, 4)
NGRAM_BYTES = (2, 3)
LEXICON_MIN_COUNT = 5

TRAINING_STEPS = 120
WORDS_PER_STEP = 4096
TRAINING_CHAIN_WORDS = 32
LEARNING_RATE = 0.3


class Lexicon:
    """Maps each frequent training word to the label under which its relative frequency is highest."""

    def __init__(
        self, vocab: list[bytes], word: np.ndarray, label: np.ndarray, num_labels: int
    ):
        counts = np.bincount(
            word * num_labels + label, minlength=len(vocab) * num_labels
        ).reshape(-1, num_labels)
        is_frequent = counts.sum(axis=1) >= LEXICON_MIN_COUNT
        self._index = KeyIndex(
            WordBatch(vocab, WHITESPACE_DELIMITED).hashes[is_frequent]
        )
        self._entries = np.append(
            (counts[is_frequent] / np.maximum(counts.sum(axis=0), 1)).argmax(axis=1),
            num_labels,
        )

    def entries_of(self, words: WordBatch) -> np.ndarray:
        """Return each word's lexicon label, or the number of labels for a word not in the lexicon."""
        return self._entries[self._index.find(words.hashes)]


class FeatureMatrix:
    """A sparse matrix of hashed features per distinct word: the word, its lexicon entry, affixes and byte n-grams."""

    def __init__(self, vocab: list[bytes], lexicon: Lexicon):
        words = WordBatch(vocab, WHITESPACE_DELIMITED)
        windows = sliding_uint64_view(words.data)
        word_ids = np.arange(len(words))
        features = [
            (word_ids, words.hashes, 1.0),
            (word_ids, lexicon.entries_of(words).astype(np.uint64), 1.0),
        ]
        for size in AFFIX_BYTES:
            affix_lengths = np.minimum(words.lengths, size)
            features += [
                (word_ids, low_bytes(windows[starts], affix_lengths), 0.5)
                for starts in (words.starts, words.ends - affix_lengths)
            ]
        for size in NGRAM_BYTES:
            # The n-grams include the spaces on both sides of the word.
            word, offset = expand_groups(words.lengths + 3 - size)
            features.append(
                (
                    word,
                    low_bytes(windows[words.starts[word] - 1 + offset], size),
                    words.lengths[word] ** -0.5,
                )
            )
        salts = mix64(np.arange(1, len(features) + 1, dtype=np.uint64))
        self.words = len(words)
        self._word = np.concatenate([word for word, _, _ in features])
        self._slot = np.concatenate(
            [
                top_bits((key ^ salt) * GOLDEN_RATIO_64, FEATURE_BITS)
                for (_, key, _), salt in zip(features, salts)
            ]
        )
        self._value = np.concatenate(
            [np.broadcast_to(value, len(word)) for word, _, value in features]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute emission scores of shape (labels, words) from ``weights`` of shape (labels, feature slots)."""
        return np.stack(
            [
                np.bincount(self._word, row[self._slot] * self._value, self.words)
                for row in weights
            ]
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Compute the weight gradient of shape (labels, feature slots) from ``errors`` of shape (labels, words)."""
        return np.stack(
            [
                np.bincount(
                    self._slot, row[self._word] * self._value, 1 << FEATURE_BITS
                )
                for row in errors
            ]
        )


def split_into_chains(lengths: np.ndarray, max_length: int) -> np.ndarray:
    """Split each sequence evenly into chains of at most ``max_length`` words and return the chain lengths."""
    chain_counts = -(-lengths // max_length)
    sequence_ids, chain_indices = expand_groups(chain_counts)
    return (lengths[sequence_ids] + chain_indices) // chain_counts[sequence_ids]


def forward_backward(
    scores: np.ndarray,
    word: np.ndarray,
    chain_lengths: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior marginals of shape (labels, positions) and the expected count of each transition.

    Position ``i`` has the emission scores ``scores[:, word[i]]``, and ``chain_lengths`` splits the positions into
    consecutive chains. Chains are batched, longest first, so each time step is one matrix product.
    """
    by_length = np.argsort(-chain_lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -chain_lengths[by_length], -np.arange(chain_lengths.max(initial=0))
    )
    time_steps, chain_indices = expand_groups(batch_sizes)
    positions = group_offsets(chain_lengths)[by_length][chain_indices] + time_steps
    step_slices = [
        slice(start, end) for start, end in pairwise(group_offsets(batch_sizes))
    ]
    emission_potentials = np.exp(scores - scores.max(axis=0)).take(
        word[positions], axis=1
    )
    transition_potentials = np.exp(transitions - transitions.max())

    belief = emission_potentials.copy()
    for t, step_slice in enumerate(step_slices):
        if t:
            belief[:, step_slice] *= (
                transition_potentials.T
                @ belief[:, step_slices[t - 1]][:, : batch_sizes[t]]
            )
        belief[:, step_slice] /= belief[:, step_slice].sum(axis=0)
    expected_transitions = np.zeros_like(transition_potentials)
    for t in range(len(step_slices) - 1, 0, -1):
        prev_belief = belief[:, step_slices[t - 1]][:, : batch_sizes[t]]
        # Ratio of the smoothed posterior to the forward prediction from the preceding words.
        ratio = belief[:, step_slices[t]] / (transition_potentials.T @ prev_belief)
        expected_transitions += transition_potentials * (prev_belief @ ratio.T)
        prev_belief *= transition_potentials @ ratio
    inverse_order = np.empty_like(positions)
    inverse_order[positions] = np.arange(len(positions))
    return belief.take(inverse_order, axis=1), expected_transitions


@dataclass(frozen=True)
class WordCrf:
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, vocab: list[bytes], word: np.ndarray, label: np.ndarray, num_labels: int
    ) -> WordCrf:
        """Use Adagrad to maximise the likelihood of ``label`` for the sequence ``word``, which indexes ``vocab``."""
        lexicon = Lexicon(vocab, word, label, num_labels)
        model = cls(
            lexicon,
            np.zeros((num_labels, 1 << FEATURE_BITS)),
            np.zeros((num_labels, num_labels)),
        )
        params = model.weights, model.transitions
        accumulators = [np.ones_like(param) for param in params]
        for start in islice(cycle(range(0, len(word), WORDS_PER_STEP)), TRAINING_STEPS):
            unique_ids, local_ids = np.unique(
                word[start : start + WORDS_PER_STEP], return_inverse=True
            )
            features = FeatureMatrix(
                [vocab[word_id] for word_id in unique_ids], lexicon
            )
            gradients = model.gradients(
                features, local_ids, label[start : start + WORDS_PER_STEP]
            )
            for param, accumulator, gradient in zip(params, accumulators, gradients):
                accumulator += gradient**2
                param += LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def gradients(
        self, features: FeatureMatrix, word: np.ndarray, label: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients: observed minus expected feature and transition counts."""
        chain_lengths = split_into_chains(np.array([len(word)]), TRAINING_CHAIN_WORDS)
        errors, expected_transitions = forward_backward(
            features.scores(self.weights), word, chain_lengths, self.transitions
        )
        errors[label, np.arange(len(word))] -= 1
        word_errors = np.stack(
            [np.bincount(word, -row, features.words) for row in errors]
        )
        non_start_positions = np.delete(
            np.arange(len(word)), group_offsets(chain_lengths)[:-1]
        )
        transition_grad = -expected_transitions
        np.add.at(
            transition_grad,
            (label[non_start_positions - 1], label[non_start_positions]),
            1,
        )
        return features.gradient(word_errors), transition_grad

    def posteriors(
        self, vocab: list[bytes], word: np.ndarray, chain_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each label at each position of the sequence ``word``."""
        scores = FeatureMatrix(vocab, self.lexicon).scores(self.weights)
        return forward_backward(scores, word, chain_lengths, self.transitions)[0]
