"""A small network that predicts a masked token from the tokens on both sides of it.

The embeddings of the window feed one hidden layer. The softmax over the vocabulary is factored into
the token's frequency class and the token within its class (Goodman, "Classes for fast maximum
entropy training", 2001). It is exactly normalised, at about the square root of the full cost.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from barolake.llm.arrays import mark_key_changes, lengths_to_offsets, find_runs

# Decay rates of Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99
# Logits up to this magnitude can be exponentiated and summed in float32 without shifting.
_MAX_SAFE_LOGIT = 70


class Layers(NamedTuple):
    """Views into one flat vector of weights, or of their gradients.

    The last hidden unit is always 1, so the last weight of a class or token is its bias.
    """

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    classes: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are passed in as a flat vector so they are easy to average.

    Token ids start at 0. In a context, the id after the last token id marks a text boundary.
    """

    shares: np.ndarray
    class_of: np.ndarray
    window: int
    embedding_size: int
    hidden_size: int

    @classmethod
    def for_counts(
        cls, counts: np.ndarray, window: int, embedding_size: int, hidden_size: int
    ) -> Self:
        """Build a network from descending token counts, followed by the out-of-vocabulary count.

        The out-of-vocabulary token gets its own class. The square roots of a class's token
        frequencies sum to about 1, which minimises the number of outputs computed per token.
        """
        frequencies = (counts + 1) / (counts + 1).sum()
        bins = np.append(np.floor(np.cumsum(np.sqrt(frequencies[:-1]))), -1)
        class_of = (np.cumsum(mark_key_changes(bins)) - 1).astype(np.uint16)
        return cls(frequencies, class_of, window, embedding_size, hidden_size)

    @property
    def border(self) -> int:
        return len(self.shares)

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small random weights, with output biases set to the unigram distribution."""
        size = sum(rows * columns for rows, columns in self._shapes())
        weights = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        layers = self._layers(weights)
        class_priors = np.bincount(self.class_of, self.shares)
        layers.hidden_bias[:] = 0
        layers.classes[:, -1] = np.log(class_priors)
        layers.tokens[:, -1] = np.log(self.shares / class_priors[self.class_of])
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log-probability of each target given its context.

        If ``gradient`` is given, accumulate the gradient of the negative log-likelihood into it.
        """
        layers = self._layers(weights)
        is_training = gradient is not None
        grads = self._layers(gradient) if is_training else None
        order = np.argsort(self.class_of[targets], kind="stable")
        contexts = contexts.take(order, axis=0)
        targets = targets[order]
        classes = self.class_of[targets]
        class_offsets = lengths_to_offsets(np.bincount(self.class_of))

        inputs = layers.embeddings.take(contexts, axis=0).reshape(len(targets), -1)
        hidden = inputs @ layers.hidden
        hidden += layers.hidden_bias
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1
        log_probs, logit_grad = _softmax(layers.classes, hidden, classes, is_training)
        if is_training:
            grads.classes[:] += logit_grad @ hidden
            hidden_grad = logit_grad.T @ layers.classes
        for start, length in zip(*find_runs(mark_key_changes(classes)), strict=True):
            rows = slice(start, start + length)
            token_slice = slice(*class_offsets[classes[start] :][:2])
            output_weights = layers.tokens[token_slice]
            token_log_probs, logit_grad = _softmax(
                output_weights,
                hidden[rows],
                targets[rows] - token_slice.start,
                is_training,
            )
            log_probs[rows] += token_log_probs
            if is_training:
                grads.tokens[token_slice] += logit_grad @ hidden[rows]
                hidden_grad[rows] += logit_grad.T @ output_weights

        if is_training:
            hidden_grad *= 1 - hidden * hidden
            grads.hidden[:] += inputs.T @ hidden_grad
            grads.hidden_bias[:] += np.ones_like(log_probs) @ hidden_grad
            flat_idx = contexts.reshape(-1, 1) * self.embedding_size + np.arange(
                self.embedding_size
            )
            input_grad = hidden_grad @ layers.hidden.T
            np.add.at(grads.embeddings.ravel(), flat_idx.ravel(), input_grad.ravel())
        unsorted_log_probs = np.empty_like(log_probs)
        unsorted_log_probs[order] = log_probs.clip(max=0)
        return unsorted_log_probs

    def fit(
        self,
        weights: np.ndarray,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        rate: float,
    ) -> tuple[np.ndarray, int]:
        """Run one Adam step per batch and return the updated weights and number of tokens seen."""
        weights, num_tokens = weights.copy(), 0
        first_moment, second_moment, gradient = np.zeros(
            (3, len(weights)), weights.dtype
        )
        for step, (contexts, targets) in enumerate(batches, start=1):
            # Starting just above zero keeps unused weights' moments out of the subnormal range.
            gradient.fill(1e-12)
            self.log_probabilities(weights, contexts, targets, gradient)
            first_moment *= _MOMENTUM
            first_moment += gradient
            second_moment *= _SCALE_MEMORY
            second_moment += np.square(gradient, out=gradient)
            mean_correction = (1 - _MOMENTUM) / (1 - _MOMENTUM**step)
            rms_correction = ((1 - _SCALE_MEMORY) / (1 - _SCALE_MEMORY**step)) ** 0.5
            update = np.divide(
                first_moment, np.sqrt(second_moment, out=gradient) + 1e-3, out=gradient
            )
            update *= rate * mean_correction / rms_correction
            weights -= update
            num_tokens += len(targets)
        return weights, num_tokens

    def _shapes(self) -> Layers:
        vocab_size = len(self.shares)
        num_classes = int(self.class_of[-1]) + 1
        hidden_dim = self.hidden_size + 1
        return Layers(
            embeddings=(vocab_size + 1, self.embedding_size),
            hidden=(2 * self.window * self.embedding_size, hidden_dim),
            hidden_bias=(1, hidden_dim),
            classes=(num_classes, hidden_dim),
            tokens=(vocab_size, hidden_dim),
        )

    def _layers(self, flat_params: np.ndarray) -> Layers:
        shapes = self._shapes()
        chunks = np.split(
            flat_params, np.cumsum([rows * columns for rows, columns in shapes[:-1]])
        )
        return Layers(*map(np.reshape, chunks, shapes))


def _softmax(
    output_weights: np.ndarray,
    hidden: np.ndarray,
    targets: np.ndarray,
    is_training: bool,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log-probability and, when training, the loss gradient for the logits."""
    logits = output_weights @ hidden.T
    if (
        len(output_weights) == 1
        or np.abs(output_weights).sum(axis=1).max() > _MAX_SAFE_LOGIT
    ):
        logits -= logits.max(axis=0)
    flat_idx = targets.astype(np.int64) * len(targets) + np.arange(len(targets))
    log_probs = logits.take(flat_idx)
    exp_sums = np.ones(len(logits), logits.dtype) @ np.exp(logits, out=logits)
    log_probs -= np.log(exp_sums)
    if not is_training:
        return log_probs, None
    logits *= 1 / exp_sums
    logits.ravel()[flat_idx] -= 1
    return log_probs, logits
