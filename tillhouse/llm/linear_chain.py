"""Forward-backward for a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.texts import lengths_to_offsets

# Clamp log potentials so that every label has nonzero probability and products don't underflow to zero.
MIN_LOG_POTENTIAL = -50.0


class Posterior:
    """Posterior label distribution for a batch of sequences, given per-position ``emissions`` and label ``transitions``.

    Both are log potentials. The sequences are concatenated, with sizes given by ``lengths``. They are repacked in
    time-major order, longest first, so that each step of either pass is one matrix product over the whole batch.
    """

    def __init__(
        self, emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ) -> None:
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = lengths_to_offsets(batch_sizes)
        timesteps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        sequence_starts = lengths_to_offsets(lengths)[
            np.argsort(-lengths, kind="stable")
        ]
        self._positions = (
            sequence_starts[np.arange(len(timesteps)) - step_offsets[timesteps]]
            + timesteps
        )
        self._later = np.flatnonzero(timesteps)
        self._earlier = self._later - batch_sizes[timesteps[self._later] - 1]

        self._moves = np.exp(transitions - transitions.max()).astype(emissions.dtype)
        packed = emissions[self._positions]
        self._potentials = np.exp(
            np.maximum(packed - packed.max(axis=1, keepdims=True), MIN_LOG_POTENTIAL)
        )
        self._forward, self._backward = self._potentials.copy(), np.ones_like(
            self._potentials
        )
        self._sweep(
            list(
                zip(
                    step_offsets.tolist(),
                    step_offsets[1:].tolist(),
                    batch_sizes[1:].tolist(),
                )
            )
        )

    def _sweep(self, steps: list[tuple[int, int, int]]) -> None:
        """Run the forward and backward passes. Each step is (previous row offset, current row offset, row count)."""
        ones = np.ones((len(self._moves), 1), self._moves.dtype)
        for previous, current, count in steps:
            alpha = self._forward[previous : previous + count]
            self._forward[current : current + count] *= (
                alpha / (alpha @ ones)
            ) @ self._moves
        for previous, current, count in reversed(steps):
            weighted_beta = (
                self._potentials[current : current + count]
                * self._backward[current : current + count]
            )
            self._backward[previous : previous + count] = (
                weighted_beta / (weighted_beta @ ones)
            ) @ self._moves.T

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self._forward * self._backward
        marginals = np.empty_like(joint)
        marginals[self._positions] = joint / joint.sum(axis=1, keepdims=True)
        return marginals

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label-to-label transition, summed over all sequences."""
        alpha = self._forward[self._earlier]
        weighted_beta = self._potentials[self._later] * self._backward[self._later]
        normalizers = ((alpha @ self._moves) * weighted_beta).sum(axis=1, keepdims=True)
        return self._moves * (alpha.T @ (weighted_beta / normalizers))
