"""A character-level BiLSTM-CRF sequence tagger (Lample et al., 2016), implemented in NumPy.

Texts are split into overlapping fixed-size windows and processed in batches of hundreds, so each
time step is one matrix product and cost is linear in text length. Label 0 means "no entity".
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa

from molspark.kernels.arrays import expand_counts, counts_to_offsets
from molspark.llm import crf, text
from molspark.llm.training import minimise_with_adam
from molspark.models.fitting import ArrayModel

# Each window is a core plus a context margin on each side that overlaps the adjacent core.
CORE, MARGIN = 144, 24
WINDOW = CORE + 2 * MARGIN
PADDING = ord("\n")
# ASCII characters map to their code points; all others share this out-of-vocabulary symbol.
_OTHER = 128
_WINDOWS_PER_STEP = 512
# Most training steps use short windows for speed; the rest use full-length windows.
_TRAINING_SHAPES = [(96, 48)] * 7 + [(48, WINDOW)]
_LEARNING_RATE = 0.04

ExampleSampler = Callable[[int, int], tuple[np.ndarray, np.ndarray]]


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one symbol per code point, with a padding symbol after each text, and text offsets."""
    block = text.TextBlock(texts)
    symbols = np.minimum(block.data[block.marks(text.CHARACTER_STARTS)], _OTHER)
    return symbols, counts_to_offsets(
        block.count(text.CHARACTER_STARTS, block.offsets[:-1])
    )


def window_positions(
    offsets: np.ndarray, row: np.ndarray, core_start: np.ndarray
) -> np.ndarray:
    """Return each window's symbol positions. Positions outside the text point to its padding."""
    positions = (offsets[row] + core_start)[:, None] + np.arange(-MARGIN, CORE + MARGIN)
    padding_idx = offsets[row + 1, None] - 1
    return np.where(
        positions < offsets[row, None], padding_idx, np.minimum(positions, padding_idx)
    )


@dataclass(frozen=True)
class Tagger(ArrayModel):
    """A BiLSTM-CRF model. ``gates`` and ``output`` hold one weight matrix per direction.

    The gate order is input, forget, output, candidate. Each gate takes the hidden state, the symbol
    embedding and a constant 1 for the bias.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def find_spans(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and label of each span in the encoded texts.

        Each window is decoded independently and contributes the labeled runs that touch its core.
        Predictions are then merged across windows: contiguous labeled characters form one span,
        however many windows it crosses, and its label is chosen by plurality vote.
        """
        row, window_idx = expand_counts(-((1 - np.diff(offsets)) // CORE))
        tagged_positions, votes = [row[:0]], [row[:0]]
        for batch in np.array_split(
            np.arange(len(row)), len(row) // _WINDOWS_PER_STEP + 1
        ):
            positions = window_positions(offsets, row[batch], window_idx[batch] * CORE)
            windows = symbols[positions]
            labels = crf.viterbi_batched(self.emissions(windows), self.transitions).T
            keep_mask = _keep_runs_touching_core(labels > 0) & (windows != PADDING)
            tagged_positions.append(positions[keep_mask])
            votes.append(labels[keep_mask])
        positions, inverse = np.unique(
            np.concatenate(tagged_positions), return_inverse=True
        )
        is_span_start = np.diff(positions, prepend=-2) > 1
        vote_counts = np.zeros((is_span_start.sum(), len(self.bias)), np.int64)
        np.add.at(
            vote_counts,
            (np.cumsum(is_span_start)[inverse] - 1, np.concatenate(votes)),
            1,
        )
        return (
            positions[is_span_start],
            positions[np.roll(is_span_start, -1)] + 1,
            vote_counts.argmax(axis=1),
        )

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Return emission scores indexed by (position, label, window)."""
        return self._score(self._run(windows))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the CRF loss gradient for each field using backpropagation through time."""
        (n_windows, width), hidden, cache = windows.shape, self.output.shape[2], []
        inputs = self._run(windows, cache)
        flat_scores = self._score(inputs).transpose(2, 0, 1).reshape(labels.size, -1)
        offsets = np.arange(n_windows + 1) * width
        d_scores, d_transitions = crf.loss_gradients(
            flat_scores, self.transitions, offsets, labels.ravel()
        )
        d_scores = (
            d_scores.astype(inputs.dtype)
            .reshape(n_windows, width, -1)
            .transpose(1, 2, 0)
        )
        d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_states = self.output.mT @ d_direction_scores

        d_inputs = np.zeros_like(inputs)
        d_gates = np.zeros_like(self.gates)
        d_cell = 0
        for position in reversed(range(width)):
            gates, prev_cell, tanh_cell = cache[position]
            input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
            d_state = d_states[position] + d_inputs[position + 1, :, :hidden]
            d_cell = d_cell + d_state * output_gate * (1 - tanh_cell * tanh_cell)
            d_activations = [
                d_cell * candidate,
                d_cell * prev_cell,
                d_state * tanh_cell,
                d_cell * input_gate,
            ]
            derivatives = 2 * gates * (1 - gates)
            derivatives[:, 3] = 1 - candidate * candidate
            d_preactivations = (np.stack(d_activations, axis=1) * derivatives).reshape(
                2, 4 * hidden, n_windows
            )
            d_gates += d_preactivations @ inputs[position].mT
            d_inputs[position] = self.gates.mT @ d_preactivations
            d_cell = d_cell * forget_gate

        d_embedded = d_inputs[:-1, 0, hidden:-1] + d_inputs[-2::-1, 1, hidden:-1]
        symbols = windows.T.ravel()
        n_symbols = len(self.embedding)
        d_embedding = [
            np.bincount(symbols, grad.ravel(), n_symbols)
            for grad in d_embedded.swapaxes(0, 1)
        ]
        d_output = (d_direction_scores @ inputs[1:, :, :hidden].mT).sum(axis=0)
        return [
            np.transpose(d_embedding),
            d_gates,
            d_output,
            d_scores.sum((0, 2)),
            d_transitions,
        ]

    def _run(self, windows: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run both LSTM directions and return the gate inputs at each time step.

        Each step writes its hidden state into the next step's input.
        """
        (n_windows, width), hidden = windows.shape, self.output.shape[2]
        inputs = np.empty(
            (width + 1, 2, self.gates.shape[2], n_windows), self.gates.dtype
        )
        inputs[0, :, :hidden], inputs[:, :, -1] = 0, 1
        inputs[:-1, 0, hidden:-1] = self.embedding.take(windows.T, axis=0).mT
        inputs[:-1, 1, hidden:-1] = inputs[-2::-1, 0, hidden:-1]
        cell = np.zeros((2, hidden, n_windows), inputs.dtype)
        for position in range(width):
            gates = self.gates @ inputs[position]
            gates = np.tanh(gates, out=gates).reshape(2, 4, hidden, n_windows)
            # sigmoid(2x) = (tanh(x) + 1) / 2; the weights absorb the factor of two on x.
            gates[:, :3] += 1
            gates[:, :3] *= 0.5
            prev_cell = cell
            cell = gates[:, 1] * cell + gates[:, 0] * gates[:, 3]
            tanh_cell = np.tanh(cell)
            np.multiply(gates[:, 2], tanh_cell, out=inputs[position + 1, :, :hidden])
            if cache is not None:
                cache.append((gates, prev_cell, tanh_cell))
        return inputs

    def _score(self, inputs: np.ndarray) -> np.ndarray:
        scores = self.output @ inputs[1:, :, : self.output.shape[2]]
        return scores[:, 0] + scores[::-1, 1] + self.bias[:, None]


def init_tagger(n_labels: int, hidden: int, n_dimensions: int, seed: int) -> Tagger:
    """Initialize random weights, with similar embeddings within each of 0-9, a-z and A-Z."""
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 1, (_OTHER + 1, n_dimensions))
    for first, last in (b"09", b"az", b"AZ"):
        embedding[first : last + 1] = (
            embedding[first] + 0.1 * embedding[first : last + 1]
        )
    gates = rng.normal(0, 0.15, (2, 4 * hidden, hidden + n_dimensions + 1))
    gates[:, hidden : 2 * hidden, -1] += 0.75
    output = rng.normal(0, 0.3, (2, n_labels, hidden))
    tagger = Tagger(embedding, gates, output, np.eye(n_labels)[0], 3 * np.eye(n_labels))
    return Tagger(*(weights.astype(np.float32) for weights in astuple(tagger)))


def train(tagger: Tagger, sampler: ExampleSampler, n_steps: int) -> None:
    """Train in place. ``sampler(n, width)`` returns the symbols and labels of ``n`` new windows."""
    batch_shapes = cycle(_TRAINING_SHAPES)
    weights = list(vars(tagger).values())

    def compute_gradients() -> list[np.ndarray]:
        *d_network, d_transitions = tagger.gradients(*sampler(*next(batch_shapes)))
        # Freeze self-transitions at one shared score; the bias already distinguishes the labels.
        np.fill_diagonal(d_transitions, 0)
        return [*d_network, d_transitions]

    minimise_with_adam(weights, compute_gradients, n_steps, _LEARNING_RATE)


def _keep_runs_touching_core(is_tagged: np.ndarray) -> np.ndarray:
    """Keep tagged margin positions only where they extend a tagged run from the core."""
    keep_mask = is_tagged.copy()
    keep_mask[:, MARGIN::-1] = np.logical_and.accumulate(
        is_tagged[:, MARGIN::-1], axis=1
    )
    keep_mask[:, -MARGIN - 1 :] = np.logical_and.accumulate(
        is_tagged[:, -MARGIN - 1 :], axis=1
    )
    return keep_mask
