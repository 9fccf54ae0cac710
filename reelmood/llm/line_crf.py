"""A linear-chain conditional random field that labels lines as content or boilerplate."""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SYMBOLS = b"#*$%&|<>"

# Initial feature weights; positive values favor boilerplate. Training is regularized toward these.
PRIOR_WEIGHTS = {
    "bias": -1.0,
    "log_words": -0.5,
    "symbols_per_word": 5.0,
    "exclamations_per_word": 3.0,
    "capital_share": 2.0,
    "digit_share": 4.0,
    "letter_share": -0.5,
    "ends_sentence": -0.3,
    "repeats_earlier_line": 3.0,
}
# Transition scores indexed by [previous label][next label], where 0 is content and 1 is boilerplate.
PRIOR_TRANSITIONS = ((0.25, -0.25), (-0.25, 0.25))

_SENTENCE_TERMINATORS = tuple(end.encode() for end in '.?!"…。？！')
_CLASS_MEMBERS = {
    "s": SYMBOLS,
    "!": b"!",
    "A": string.ascii_uppercase.encode(),
    "a": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "9": string.digits.encode(),
}
_CLASS_BY_BYTE = {
    byte: ord(name) for name, members in _CLASS_MEMBERS.items() for byte in members
}
_BYTE_CLASS_TABLE = bytes(_CLASS_BY_BYTE.get(byte, 0) for byte in range(256))


def line_features(lines: Sequence[bytes]) -> list[list[float]]:
    """Compute the features listed in ``PRIOR_WEIGHTS``, given the non-blank lines of one document."""
    seen_lines, features = set(), []
    for line in lines:
        byte_classes = line.translate(_BYTE_CLASS_TABLE)
        word_count = max(len(line.translate(None, SYMBOLS).split()), 1)
        uppercase_count = byte_classes.count(b"A")
        letter_count = uppercase_count + byte_classes.count(b"a")
        features.append(
            [
                1.0,
                min(math.log(word_count) / 4, 1.0),
                min(byte_classes.count(b"s") / word_count, 1.0),
                min(byte_classes.count(b"!") / word_count, 1.0),
                uppercase_count / max(letter_count, 1),
                byte_classes.count(b"9") / len(line),
                letter_count / len(line),
                float(line.rstrip().endswith(_SENTENCE_TERMINATORS)),
                float(line in seen_lines),
            ]
        )
        seen_lines.add(line)
    return features


@dataclass(frozen=True)
class LineCrf:
    """Scores a label sequence as its transition scores plus its boilerplate lines' weighted features."""

    weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
    transitions: Sequence[Sequence[float]] = PRIOR_TRANSITIONS

    def decode(self, features: Sequence[Sequence[float]]) -> list[bool]:
        """Return whether each line is boilerplate using Viterbi decoding. Ties resolve to content."""
        if not len(features):
            return []
        (stay_content, enter_boilerplate), (leave_boilerplate, stay_boilerplate) = (
            self.transitions
        )
        first_emission, *emissions = np.dot(features, self.weights).tolist()
        content_score = 0.0
        boilerplate_score = first_emission
        backpointers = []
        for emission in emissions:
            to_content = (
                content_score + stay_content,
                boilerplate_score + leave_boilerplate,
            )
            to_boilerplate = (
                content_score + enter_boilerplate,
                boilerplate_score + stay_boilerplate,
            )
            backpointers.append(
                (to_content[1] > to_content[0], to_boilerplate[1] > to_boilerplate[0])
            )
            content_score = max(to_content)
            boilerplate_score = max(to_boilerplate) + emission
        labels = [boilerplate_score > content_score]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]

    @classmethod
    def fit(
        cls,
        sequences: Sequence[tuple[np.ndarray, np.ndarray]],
        prior_strength: float = 1.0,
        tolerance: float = 1e-4,
    ) -> "LineCrf":
        """Fit the maximum a posteriori (MAP) model to ``(features, is_boilerplate)`` sequences.

        Runs gradient descent with Barzilai-Borwein step sizes until no gradient component, averaged
        per line, exceeds ``tolerance`` in magnitude. Returns the prior model if there are no lines.
        """
        sequences = [sequence for sequence in sequences if len(sequence[1])]
        if not sequences:
            return cls()
        batch = _PaddedSequences(sequences)
        prior = np.append(cls().weights, cls().transitions)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, grad = batch.loss(params[:-4], params[-4:].reshape(2, 2))
            penalty_grad = prior_strength * (params - prior)
            return loss + penalty_grad @ (params - prior) / 2, grad + penalty_grad

        params, step_size = prior, 1 / batch.lines
        loss, grad = objective(params)
        losses = [loss]
        while np.abs(grad).max() > tolerance * batch.lines:
            loss, new_grad = objective(params - step_size * grad)
            if not loss < max(losses[-10:]):
                step_size /= 2
                continue
            params, grad_diff = params - step_size * grad, grad - new_grad
            step_size, grad = (
                step_size * (grad @ grad_diff) / (grad_diff @ grad_diff),
                new_grad,
            )
            losses.append(loss)
        return cls(params[:-4].tolist(), params[-4:].reshape(2, 2).tolist())


class _PaddedSequences:
    """A batch of labelled sequences, padded to a common length for vectorized processing."""

    def __init__(self, sequences: Sequence[tuple[np.ndarray, np.ndarray]]) -> None:
        lengths = np.array([len(labels) for _, labels in sequences])
        self.lines = int(lengths.sum())
        valid_mask = np.arange(lengths.max()) < lengths[:, None]
        self._features = np.zeros((*valid_mask.shape, len(PRIOR_WEIGHTS)))
        self._features[valid_mask] = np.concatenate(
            [features for features, _ in sequences]
        )
        labels = np.zeros(valid_mask.shape, np.int64)
        labels[valid_mask] = np.concatenate([labels for _, labels in sequences])
        self._linked = valid_mask[:, 1:, None, None]
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:])[valid_mask[:, 1:]], minlength=4
        )
        self._observed = np.append(
            np.tensordot(labels, self._features, 2), transition_counts
        )

    def loss(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood (up to a constant) and its gradient by forward-backward."""
        emissions = (self._features @ weights)[..., None] * [0.0, 1.0]
        edge_scores = transitions * self._linked + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(edge_scores.shape[1]):
            forward[:, t + 1] = np.logaddexp.reduce(
                forward[:, t, :, None] + edge_scores[:, t], 1
            )
        for t in reversed(range(edge_scores.shape[1])):
            backward[:, t] = np.logaddexp.reduce(
                edge_scores[:, t] + backward[:, t + 1, None, :], 2
            )
        log_normalizers = np.logaddexp.reduce(forward[:, -1], 1)
        forward -= log_normalizers[:, None, None]
        boilerplate_probs = np.exp(forward + backward)[..., 1]
        transition_probs = (
            np.exp(forward[:, :-1, :, None] + edge_scores + backward[:, 1:, None, :])
            * self._linked
        )
        expected = np.append(
            np.tensordot(boilerplate_probs, self._features, 2),
            transition_probs.sum((0, 1)),
        )
        observed_score = self._observed @ np.append(weights, transitions)
        return log_normalizers.sum() - observed_score, expected - self._observed
