"""Batched forward-backward inference for a linear-chain conditional random field."""

import math

import numpy as np

_TOLERANCE = 1e-6
_MIN_LOG_POTENTIAL = -30.0


def _compute_forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message at each position: the weight of each label given the preceding positions.

    The concatenated sequences are split into equal chunks that run in lockstep, so one very long text costs no more
    than many short ones. A chunk that begins mid-sequence starts from an initial guess, and is recomputed until its
    incoming message matches the outgoing message of the previous chunk.
    """
    size, num_labels = potentials.shape
    chunk_size = math.isqrt(size // 4) + 1
    num_chunks = -(-size // chunk_size)
    padding = num_chunks * chunk_size - size
    unary = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1).reshape(
        num_chunks, chunk_size, num_labels
    )
    unary = np.ascontiguousarray(unary.transpose(1, 2, 0))
    reset_mask = (
        np.pad(is_start, (0, padding), constant_values=True)
        .reshape(num_chunks, chunk_size)
        .T
    )

    messages = np.empty_like(unary)
    incoming = np.ones((num_labels, num_chunks + 1), np.float32)
    stale = np.arange(num_chunks)
    while len(stale):
        active = slice(stale[0], stale[-1] + 1)
        message = incoming[:, active]
        for step in range(chunk_size):
            messages[step, :, active] = message = np.where(
                reset_mask[step, active], np.float32(1), message
            )
            belief = message * unary[step, :, active]
            message = transitions.T @ (belief / belief.sum(axis=0))
        next_incoming = incoming[:, active.start + 1 : active.stop + 1]
        changed = (np.abs(message - next_incoming) > _TOLERANCE * next_incoming).any(
            axis=0
        )
        next_incoming[:] = message
        stale = active.start + 1 + np.flatnonzero(changed)
        stale = stale[stale < num_chunks]
    return messages.transpose(2, 0, 1).reshape(-1, num_labels)[:size]


class LinearChain:
    """Label posteriors for concatenated sequences, where `is_start` marks the first position of each sequence.

    `emissions` scores each label at each position, and `transitions[i, j]` scores label i followed by label j.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
    ) -> None:
        log_potentials = emissions - np.maximum.reduce(list(emissions.T))[:, None]
        self._potentials = np.exp(
            np.maximum(log_potentials, _MIN_LOG_POTENTIAL), dtype=np.float32
        )
        self._moves = np.exp(transitions - transitions.max(), dtype=np.float32)
        self._firsts = is_start
        self._forward = (
            _compute_forward_messages(self._potentials, self._moves, is_start)
            * self._potentials
        )
        self._backward = _compute_forward_messages(
            self._potentials[::-1], self._moves.T, np.roll(is_start, -1)[::-1]
        )[::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position, given the whole sequence."""
        joint = self._forward * self._backward
        return joint / sum(joint.T)[:, None]

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        positions = np.flatnonzero(~self._firsts)
        forward = self._forward[positions - 1]
        backward = (self._potentials * self._backward)[positions]
        normalizers = ((forward @ self._moves) * backward).sum(axis=1, keepdims=True)
        return self._moves * (forward.T @ (backward / normalizers))
