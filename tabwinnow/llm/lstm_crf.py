"""A bidirectional LSTM with a linear-chain CRF layer (Huang, Xu and Yu, 2015), small enough to run on a full corpus.

Arrays have shape (step, feature, sequence). The LSTM uses the softsign activation, ``x / (1 + |x|)``, which costs a
fifth as much as tanh. Tag 0 means outside any span.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Margin added to the score of every wrong tag in training (softmax-margin loss). Without it the transitions alone
# would keep tags from changing, and a slight bias towards a wrong tag would accumulate over a long sequence.
WRONG_TAG_BONUS = 2.0


class LSTMStep(NamedTuple):
    """The hidden ``state`` after one step, and the intermediate values needed for backpropagation."""

    state_and_input: np.ndarray
    gates: np.ndarray
    memory_before: np.ndarray
    squashed_memory: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class LstmCrf:
    """BiLSTM-CRF weights. ``cells`` and ``outputs`` hold one matrix per direction, with the bias in the last column."""

    embeddings: np.ndarray
    cells: np.ndarray
    outputs: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, embeddings: np.ndarray, hidden: int, tags: int, random: np.random.Generator
    ) -> "LstmCrf":
        cell_weights = random.normal(
            0, 0.3, (2, 4 * hidden, hidden + len(embeddings) + 1)
        )
        cell_weights[:, hidden : 2 * hidden, -1] = (
            2  # Bias the forget gate so that cells initially retain their state.
        )
        output_weights = random.normal(0, 0.3, (2, tags, hidden + 1))
        return cls(
            *map(
                np.float32,
                (embeddings, cell_weights, output_weights, 4 * np.eye(tags) - 4),
            )
        )

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag at each step."""
        inputs = self.embeddings.take(symbols, axis=1).swapaxes(0, 1)
        scores = np.zeros(
            (len(symbols), len(self.transitions), symbols.shape[1]), self.cells.dtype
        )
        for cell_weights, output_weights, direction in zip(
            self.cells, self.outputs[:, :, :-1] / 2, (1, -1)
        ):
            for score, doubled_state in zip(
                scores[::direction], _doubled_states(cell_weights, inputs[::direction])
            ):
                score += output_weights @ doubled_state
        scores += self.outputs[:, :, -1:].sum(axis=0)
        return scores

    def may_be_tagged(self, scores: np.ndarray) -> np.ndarray:
        """Return a flag per sequence that is false only if :meth:`best_tags` would tag every step as outside.

        Runs Viterbi with all other tags merged into one that takes the maximum of their scores and transitions.
        """
        transitions = self.transitions - self.transitions[0, 0]
        enter = transitions[0, 1:].max()
        stay = transitions[1:, 1:].max()
        leave = transitions[1:, 0].max()
        margins = scores[:, 1:].max(axis=1) - scores[:, 0]
        outside = np.zeros_like(margins[0])
        inside = margins[0]
        for margin in margins[1:]:
            outside, inside = np.maximum(outside, inside + leave), margin + np.maximum(
                outside + enter, inside + stay
            )
        return np.maximum(outside, inside) > 0

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """Return the Viterbi path of each sequence. Only paths that outscore the all-outside path need backtracking."""
        transitions = (self.transitions - self.transitions[0, 0])[:, :, None]
        path_scores = scores - scores[:, :1]
        for step in range(1, len(path_scores)):
            path_scores[step] += (path_scores[step - 1][:, None] + transitions).max(
                axis=0
            )

        tags = np.zeros((len(path_scores), path_scores.shape[2]), np.uint8)
        tagged = np.flatnonzero(path_scores[-1].max(axis=0) > 0)
        next_transitions = 0
        for step in reversed(range(len(path_scores) if len(tagged) else 0)):
            tags[step, tagged] = step_tags = (
                path_scores[step][:, tagged] + next_transitions
            ).argmax(axis=0)
            next_transitions = self.transitions[:, step_tags]
        return tags

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Take an Adam step for each batch of symbols and tags."""
        weights = list(vars(self).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step, (batch, learning_rate) in enumerate(
            zip(batches, learning_rates), start=1
        ):
            for weight, grad, m, v in zip(
                weights, self.gradients(*batch), first_moments, second_moments
            ):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                weight -= (
                    learning_rate
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                )

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the loss, in the same order as the weight fields."""
        steps = list(self._read(symbols))
        states = np.stack([step.state for step in steps])
        is_wrong_tag = tags[:, None] != np.arange(len(self.transitions))[:, None]
        scores = self._project(states) + np.float32(WRONG_TAG_BONUS) * is_wrong_tag
        d_scores, d_transitions = self._crf_gradients(scores, tags)
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_output_weights = np.dstack(
            [(d_scores @ states.mT).sum(axis=0), d_scores.sum(axis=(0, 3))]
        )
        d_states = self.outputs[:, :, :-1].mT @ d_scores

        hidden = states.shape[2]
        d_cell_weights = np.zeros_like(self.cells)
        d_inputs = []
        d_recurrent = d_cell = 0
        for d_state, (state_and_input, gates, prev_cell, activated_cell, _) in zip(
            d_states[::-1], reversed(steps)
        ):
            input_gate, forget_gate, output_gate, candidate = _gate_values(gates)
            d_state = d_state + d_recurrent
            d_cell = d_cell + d_state * output_gate * (1 - np.abs(activated_cell)) ** 2
            d_activations = [
                d_cell * candidate / 2,
                d_cell * prev_cell / 2,
                d_state * activated_cell / 2,
                d_cell * input_gate,
            ]
            d_gates = np.concatenate(d_activations, axis=1) * (1 - np.abs(gates)) ** 2
            d_cell_weights += d_gates @ state_and_input.mT
            d_state_and_input = self.cells.mT @ d_gates
            d_recurrent = d_state_and_input[:, :hidden]
            d_cell = d_cell * forget_gate
            d_inputs.append(d_state_and_input[:, hidden:-1])

        d_inputs = np.stack(d_inputs[::-1])
        d_features = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
        d_embeddings = [
            np.bincount(symbols.ravel(), row.ravel(), self.embeddings.shape[1])
            for row in d_features
        ]
        return [np.array(d_embeddings), d_cell_weights, d_output_weights, d_transitions]

    def _read(self, symbols: np.ndarray) -> Iterator[LSTMStep]:
        """Run the forward pass, yielding the steps of both directions together, each in its own processing order."""
        hidden = self.cells.shape[1] // 4
        inputs = (
            np.vstack([self.embeddings, np.ones_like(self.embeddings[0])])
            .take(symbols, axis=1)
            .swapaxes(0, 1)
        )
        state = cell = np.zeros((2, hidden, symbols.shape[1]), self.cells.dtype)
        for fwd_input, bwd_input in zip(inputs, inputs[::-1]):
            state_and_input = np.empty(
                (2, self.cells.shape[2], symbols.shape[1]), self.cells.dtype
            )
            (
                state_and_input[:, :hidden],
                state_and_input[0, hidden:],
                state_and_input[1, hidden:],
            ) = (state, fwd_input, bwd_input)
            gates = _softsign(self.cells @ state_and_input)
            input_gate, forget_gate, output_gate, candidate = _gate_values(gates)
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            activated_cell = _softsign(cell)
            state = output_gate * activated_cell
            yield LSTMStep(state_and_input, gates, prev_cell, activated_cell, state)

    def _project(self, states: Iterable[np.ndarray]) -> np.ndarray:
        direction_scores = np.stack(
            [self.outputs[:, :, :-1] @ state for state in states]
        )
        return (
            direction_scores[:, 0]
            + direction_scores[::-1, 1]
            + self.outputs[:, :, -1:].sum(axis=0)
        )

    def _crf_gradients(
        self, scores: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the CRF gradients: expected minus observed counts of each tag at each step, and of each transition."""
        emissions = np.exp(np.float64(scores - scores.max(axis=1, keepdims=True)))
        transitions = np.exp(np.float64(self.transitions))
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        forward[0] /= forward[0].sum(axis=0)
        for step in range(1, len(emissions)):
            incoming = transitions.T @ forward[step - 1]
            emissions[step] /= (emissions[step] * incoming).sum(axis=0)
            forward[step] = emissions[step] * incoming
        for step in reversed(range(1, len(emissions))):
            backward[step - 1] = transitions @ (emissions[step] * backward[step])

        d_transitions = transitions * (
            forward[:-1] @ (emissions * backward)[1:].mT
        ).sum(axis=0)
        np.subtract.at(d_transitions, (tags[:-1], tags[1:]), 1)
        d_scores = forward * backward - (
            tags[:, None] == np.arange(len(transitions))[:, None]
        )
        return d_scores.astype(scores.dtype), d_transitions


def _doubled_states(
    cell_weights: np.ndarray, inputs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield twice the hidden state of one direction at each step, in a buffer that the next step overwrites.

    Unlike training, this stores no intermediate steps, so it works in place and stays in the CPU cache. The gates are
    left in (0, 2) to save a pass over them. Doubling is exact, so the states match those of training bit for bit.
    """
    hidden = len(cell_weights) // 4
    batch_size = inputs.shape[2]
    cell_weights = np.hstack([cell_weights[:, :hidden] / 2, cell_weights[:, hidden:]])
    one = np.array(1, cell_weights.dtype)
    half = np.array(0.5, cell_weights.dtype)
    state_and_input = np.zeros((cell_weights.shape[1], batch_size), cell_weights.dtype)
    state_and_input[-1] = 1
    state = state_and_input[:hidden]
    cell = np.zeros_like(state_and_input[:hidden])
    gates, denominators = np.empty(
        (2, len(cell_weights), batch_size), cell_weights.dtype
    )
    control_gates, (input_gate, forget_gate, output_gate, candidate) = gates[
        :-hidden
    ], np.split(gates, 4)
    for features in inputs:
        state_and_input[hidden:-1] = features
        np.matmul(cell_weights, state_and_input, out=gates)
        np.abs(gates, out=denominators)
        denominators += one
        gates /= denominators
        control_gates += one

        cell *= forget_gate
        candidate *= input_gate
        cell += candidate
        cell *= half

        np.abs(cell, out=state)
        state += one
        np.divide(cell, state, out=state)
        state *= output_gate
        yield state


def _softsign(values: np.ndarray) -> np.ndarray:
    denominator = np.abs(values)
    denominator += 1
    return np.divide(values, denominator, out=denominator)


def _gate_values(activations: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the input, forget and output gates, rescaled to (0, 1), and the candidate cell state."""
    hidden = activations.shape[1] // 4
    gates = activations[:, :-hidden] * 0.5
    gates += 0.5
    return (
        gates[:, :hidden],
        gates[:, hidden:-hidden],
        gates[:, -hidden:],
        activations[:, -hidden:],
    )
