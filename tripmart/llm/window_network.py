"""A small neural network that predicts a masked token from its left and right context.

Tokens are given as slot IDs (vocabulary indices). The context window's embeddings feed a ReLU hidden layer.
A full softmax over all slots would dominate the cost, so a hierarchical softmax predicts the slot ID digit by digit,
conditioning each digit on the context and the preceding digits. The product is a normalized distribution over the
slots. Each slot has its own embedding, and the number of digits depends on the number of slots.
"""

import copy
import math
from collections.abc import Iterator

import numpy as np

from tripmart.llm.training import Adagrad

REACH, EMBEDDING, HIDDEN = 2, 16, 32
BASE = 16
ONE_HOT = np.eye(BASE, dtype=np.float32)
DIGIT_PAIRS = np.column_stack(np.divmod(np.arange(BASE**2), BASE)).ravel()
# Pads positions beyond either end of a text and maps to the last embedding.
PADDING_SLOT = -1


def _weight_shapes(n_slots: int) -> list[tuple[int, ...]]:
    n_digits = math.ceil((n_slots - 1).bit_length() / math.log2(BASE))
    return [
        (n_slots + 1, EMBEDDING),
        (HIDDEN, 2 * REACH * EMBEDDING),
        (HIDDEN, 1),
        (n_digits - 1, HIDDEN, BASE),
        (n_digits, BASE, HIDDEN),
    ]


# Slot and weight counts of the smallest network.
N_SLOTS = BASE**3
N_WEIGHTS = sum(map(math.prod, _weight_shapes(N_SLOTS)))


def windows(slots: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return each token's context window: the neighbouring slots in the same text, excluding the token itself."""
    starts = np.arange(len(slots)) + text_ids * REACH
    padded = np.full(starts.max(initial=0) + 2 * REACH + 1, PADDING_SLOT, np.int32)
    padded[REACH:][starts] = slots
    return np.stack(
        [
            padded[offset:].take(starts)
            for offset in range(2 * REACH + 1)
            if offset != REACH
        ],
        axis=1,
    )


class WindowNetwork:
    """A network with flat ``weights`` on top of a unigram prior, which it reproduces exactly when untrained."""

    def __init__(self, slot_counts: np.ndarray, weights: np.ndarray):
        self.weights, self._priors = weights, []
        self._shared_shapes = _weight_shapes(len(slot_counts))[1:]
        self._marks = np.empty(len(slot_counts) + 1, np.int32)
        while (stride := BASE ** len(self._priors)) < len(slot_counts):
            n_classes = min(BASE, math.ceil(len(slot_counts) / stride))
            padded = np.pad(slot_counts, (0, -len(slot_counts) % (n_classes * stride)))
            counts = padded.reshape(-1, n_classes, stride).sum(axis=0)
            with np.errstate(divide="ignore"):
                self._priors.append(
                    np.log(counts / counts.sum(axis=0)).T.astype(np.float32, order="C")
                )

    @classmethod
    def untrained(cls, slot_counts: np.ndarray, seed: int) -> "WindowNetwork":
        """Create a network with small random weights and a zero-initialized output layer."""
        n_weights = sum(map(math.prod, _weight_shapes(len(slot_counts))))
        network = cls(slot_counts, np.empty(n_weights, np.float32))
        rng = np.random.default_rng(seed)
        for chunk in np.array_split(network.weights, EMBEDDING):
            chunk[:] = rng.normal(0, 0.2, len(chunk))
        network._layers(network.weights)[-1][:] = 0
        return network

    def descend(
        self,
        contexts: np.ndarray,
        slots: np.ndarray,
        accumulator: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Apply one Adagrad step in place. Embedding updates are sparse, so cost is independent of vocabulary size."""
        active_slots, local_contexts = _factorize_slots(contexts, self._marks)
        # Every layer's size is a multiple of the embedding size, so all weights can be copied as rows of that length.
        tables = [_as_row_view(self.weights), _as_row_view(accumulator)]
        n_embeddings = len(self._marks)
        active_slots[active_slots == PADDING_SLOT] += n_embeddings
        row_ids = np.append(active_slots, np.arange(n_embeddings, len(tables[0])))
        subnetwork = copy.copy(self)
        subnetwork.weights, local_accumulator = (
            table.take(row_ids).view(accumulator.dtype) for table in tables
        )
        Adagrad([subnetwork.weights], learning_rate, [local_accumulator]).step(
            [subnetwork.gradient(local_contexts, slots)]
        )
        for table, updated in zip(tables, [subnetwork.weights, local_accumulator]):
            table.put(row_ids, _as_row_view(updated))

    def log_probabilities(self, contexts: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each slot given its context."""
        columns = np.arange(len(slots))
        log_probs = np.zeros(len(slots))
        for digits, _, logits in self._forward(self._inputs(contexts), slots):
            log_probs += logits.take(digits * len(slots) + columns)
            log_probs -= np.log(np.exp(logits, out=logits).sum(axis=0))
        return log_probs

    def gradient(self, contexts: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood, in the same layout as the weights."""
        _, hidden_weights, _, _, output_weights = self._layers(self.weights)
        gradient = np.zeros_like(self.weights)
        inputs = self._inputs(contexts)
        (
            grad_embeddings,
            grad_hidden_weights,
            grad_bias,
            grad_digits,
            grad_output_weights,
        ) = self._layers(gradient)
        columns = np.arange(len(slots))
        target_digits = []
        level_errors = []
        for level, (digits, hidden, logits) in enumerate(self._forward(inputs, slots)):
            errors = np.exp(logits, out=logits)
            errors /= errors.sum(axis=0)
            np.subtract.at(
                errors.reshape(-1), digits * len(slots) + columns, errors.dtype.type(1)
            )
            grad_output_weights[level, : len(errors)] = errors @ hidden.T
            level_errors.append(output_weights[level, : len(errors)].T @ errors)
            level_errors[-1] *= (hidden > 0).view(np.uint8)
            target_digits.append(digits)
        hidden_errors = level_errors.pop()
        for level in reversed(range(len(level_errors))):
            grad_digits[level] = hidden_errors @ ONE_HOT.take(
                target_digits[level], axis=0
            )
            hidden_errors += level_errors.pop()
        grad_hidden_weights[:], grad_bias[:, 0] = (
            hidden_errors @ inputs,
            hidden_errors.sum(axis=1),
        )
        input_errors = (
            hidden_weights.reshape(HIDDEN, 2 * REACH, EMBEDDING).T.reshape(-1, HIDDEN)
            @ hidden_errors
        )
        tokens = contexts.T.flatten()
        tokens[tokens == PADDING_SLOT] += len(grad_embeddings)
        sums = np.empty(grad_embeddings.shape[::-1], gradient.dtype)
        for dim_sums, errors in zip(sums, input_errors.reshape(EMBEDDING, -1)):
            dim_sums[:] = np.bincount(tokens, errors, len(dim_sums))
        grad_embeddings[:] = sums.T
        return gradient

    def _inputs(self, contexts: np.ndarray) -> np.ndarray:
        return (
            self._layers(self.weights)[0]
            .take(contexts, axis=0)
            .reshape(len(contexts), 2 * REACH * EMBEDDING)
        )

    def _forward(
        self, inputs: np.ndarray, slots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the target digits, hidden activations and logits for each digit position, with one column per token.

        The hidden activation buffer is reused across digit positions so that it stays in the CPU cache.
        """
        _, hidden_weights, bias, digit_embeddings, output_weights = self._layers(
            self.weights
        )
        pre_activation = hidden_weights @ inputs.T
        pre_activation += bias
        hidden = np.empty_like(pre_activation)
        for level, prior in enumerate(self._priors):
            digits = (slots // BASE**level) & (BASE - 1)
            logits = output_weights[level, : prior.shape[1]] @ pre_activation.clip(
                0, np.inf, out=hidden
            )
            logits += (
                prior.take(slots & (BASE**level - 1), axis=0).T if level else prior.T
            )
            logits -= logits.max(axis=0)
            yield digits, hidden, logits
            if level < len(self._priors) - 1:
                pre_activation += _gather_columns(
                    digit_embeddings[level], digits, hidden
                )

    def _layers(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of the token embeddings, hidden weights, hidden bias, digit embeddings and output weights."""
        start = len(flat) - sum(map(math.prod, self._shared_shapes))
        views = [flat[:start].reshape(-1, EMBEDDING)]
        for shape in self._shared_shapes:
            views.append(
                flat[start : (start := start + math.prod(shape))].reshape(shape)
            )
        return views


def _gather_columns(
    table: np.ndarray, digits: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Gather the table column for each digit, copying two at a time from a table of all pairs to halve the work."""
    if len(digits) % 2:
        return table.take(digits, axis=1, out=out)
    pair_dtype = f"V{2 * table.itemsize}"
    pairs = table.take(DIGIT_PAIRS, axis=1, mode="wrap").view(pair_dtype)
    pairs.take(
        digits[::2] * BASE + digits[1::2], axis=1, out=out.view(pair_dtype), mode="wrap"
    )
    return out


def _factorize_slots(
    slots: np.ndarray, lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique slots and inverse indices. ``lookup`` is a scratch buffer sized for all slot IDs."""
    sorted_slots = np.sort(slots.astype(lookup.dtype), axis=None)
    uniques = np.append(
        sorted_slots[:1],
        sorted_slots[1:].compress(sorted_slots[1:] != sorted_slots[:-1]),
    ).astype(np.intp)
    lookup[uniques] = np.arange(len(uniques), dtype=lookup.dtype)
    return uniques, lookup.take(slots).astype(np.intp)


def _as_row_view(flat: np.ndarray) -> np.ndarray:
    """Return a view with one item per embedding-sized row, so that NumPy copies each row as a single block."""
    return flat.view(f"V{EMBEDDING * flat.itemsize}")
