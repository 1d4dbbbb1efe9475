"""The forward-backward algorithm for linear-chain models, batched over concatenated sequences."""

from dataclasses import dataclass

import numpy as np

_CHUNK_LENGTH = 128
_CONVERGENCE_TOLERANCE = 1e-6
_MIN_LOG_POTENTIAL = -30


@dataclass(frozen=True)
class ChainBeliefs:
    """Potentials and messages that define a linear-chain model's label posterior at each position.

    The arrays have a row per label and a column per position.
    """

    potentials: np.ndarray
    transitions: np.ndarray
    is_first: np.ndarray
    from_left: np.ndarray
    from_right: np.ndarray

    @classmethod
    def infer(
        cls, scores: np.ndarray, transition_scores: np.ndarray, is_first: np.ndarray
    ) -> "ChainBeliefs":
        """Run the forward and backward passes, given log potentials and a sequence-start mask."""
        potentials = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_POTENTIAL))
        transitions = np.exp(transition_scores - transition_scores.max()).astype(
            scores.dtype
        )
        is_last = np.roll(is_first, -1)
        forward = _propagate_messages(potentials, transitions.T, is_first)
        backward = _propagate_messages(potentials[:, ::-1], transitions, is_last[::-1])[
            :, ::-1
        ]
        return cls(potentials, transitions, is_first, forward, backward)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self.from_left * self.potentials * self.from_right
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each ordered pair of labels."""
        positions = np.flatnonzero(~self.is_first)
        forward = (self.from_left * self.potentials)[:, positions - 1]
        backward = (self.potentials * self.from_right)[:, positions]
        totals = (forward * (self.transitions @ backward)).sum(axis=0)
        return self.transitions * ((forward / totals) @ backward.T)


def _propagate_messages(
    potentials: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the normalised message passed to each position from the previous one.

    Positions are split into chunks that are processed in lockstep. Each chunk starts from its
    predecessor's final message in the previous sweep, and sweeps repeat until convergence. The
    initial message's influence decays quickly, so the second sweep usually ends within a few steps.
    """
    num_labels, length = potentials.shape
    padding = -length % _CHUNK_LENGTH
    potentials = np.pad(potentials, [(0, 0), (0, padding)], constant_values=1)
    potentials = (
        potentials.reshape(num_labels, -1, _CHUNK_LENGTH).transpose(2, 0, 1).copy()
    )
    is_start = np.pad(is_start, (0, padding)).reshape(-1, _CHUNK_LENGTH).T.copy()
    messages = np.zeros_like(potentials)
    message = np.full_like(potentials[0], 1 / num_labels)
    while True:
        for position in range(_CHUNK_LENGTH):
            np.copyto(message, 1 / num_labels, where=is_start[position])
            if not (
                np.abs(message - messages[position]) > _CONVERGENCE_TOLERANCE * message
            ).any():
                return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :length]
            messages[position] = message
            message = transitions @ (message * potentials[position])
            message /= message.sum(axis=0)
        message = np.roll(message, 1, axis=1)
