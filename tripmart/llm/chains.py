"""Vectorized forward-backward inference over a batch of linear chains.

The chains are concatenated into one array. Iterating token by token would be slow in Python, so the array is
reshaped into short segments that are processed together. Each segment starts from a uniform incoming message and is
recomputed until the message from the previous segment converges. The result matches the sequential recursion.
"""

import numpy as np

SEGMENT_LENGTH = 64
TOLERANCE = 1e-5


class ChainPosterior:
    """Posterior label ``marginals`` with shape (labels, positions), the same as the log ``emissions``.

    ``transitions[a, b]`` is the log potential of label ``b`` after ``a``. ``is_start`` marks the start of each chain.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
    ):
        potentials = np.exp(emissions - emissions.max(axis=0), dtype=np.float32)
        self._steps = np.exp(transitions - transitions.max(), dtype=np.float32)
        self._opens = is_start
        forward_messages = _forward_messages(potentials, self._steps.T, is_start)
        backward_messages = _forward_messages(
            potentials[:, ::-1], self._steps, np.roll(is_start, -1)[::-1]
        )[:, ::-1]
        self._forward = forward_messages * potentials
        self._backward = backward_messages * potentials
        self.marginals = self._forward * backward_messages
        self.marginals /= self.marginals.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        alpha = self._forward[:, :-1]
        beta = self._backward[:, 1:]
        scale = ~self._opens[1:] / (alpha * (self._steps @ beta)).sum(axis=0)
        return self._steps * ((alpha * scale) @ beta.T)


def _forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute each position's incoming message from the earlier positions in its chain, normalized to sum to 1."""
    n_labels, length = potentials.shape
    padding = -length % SEGMENT_LENGTH
    n_segments = (length + padding) // SEGMENT_LENGTH
    segments = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, n_segments, SEGMENT_LENGTH
    )
    segments = np.ascontiguousarray(segments.transpose(2, 0, 1))
    resets = np.pad(is_start, (0, padding)).reshape(n_segments, SEGMENT_LENGTH).T
    uniform = np.float32(1 / n_labels)
    messages = np.empty_like(segments)
    incoming = np.full((n_labels, n_segments + 1), uniform)

    stale = np.arange(n_segments)
    while len(stale):
        # Slicing is much cheaper than fancy indexing, so recompute all segments when over a quarter are stale.
        stale = np.arange(n_segments) if 4 * len(stale) > n_segments else stale
        active = slice(n_segments) if len(stale) == n_segments else stale
        message = incoming[:, active]
        for position in range(SEGMENT_LENGTH):
            messages[position][:, active] = message = np.where(
                resets[position, active], uniform, message
            )
            message = transitions @ (message * segments[position][:, active])
            message /= message.sum(axis=0)
        changed = (np.abs(message - incoming[:, stale + 1]) > TOLERANCE * message).any(
            axis=0
        )
        incoming[:, stale + 1] = message
        stale = stale[changed & (stale + 1 < n_segments)] + 1
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :length]
