"""A gated recurrent unit (Cho et al., 2014) under a class-factored softmax (Goodman, 2001).

This is the arithmetic of one task. Many *lanes* of symbols advance side by side, a *window* of
steps at a time. The state passes from window to window and is cleared after ``END``, so a document
sees all of its own past and nothing of its neighbours. Gradients stop at the start of a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelrank.operators.matrix.arrays import iter_groups, iter_slices

END = 0


class _Step(NamedTuple):
    """What the backward pass needs of one step. Each array has one column per lane."""

    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


class Network:
    """Named views of one flat vector of ``weights``, which are zero unless given.

    Class ``c`` holds the symbols from ``class_starts[c]`` up to ``class_starts[c + 1]``. The last
    column of ``classes`` and of ``members`` is a bias.
    """

    def __init__(
        self, class_starts: np.ndarray, width: int, weights: np.ndarray | None = None
    ):
        symbols = class_starts[-1]
        classes = len(class_starts) - 1
        shapes = [
            (symbols, width),
            (3 * width, width),
            (3 * width, width),
            (3 * width, 1),
            (classes, width + 1),
            (symbols, width + 1),
        ]
        ends = np.cumsum([rows * columns for rows, columns in shapes])
        self.class_starts = class_starts
        self.width = width
        self.class_of = np.repeat(
            np.arange(classes, dtype=np.uint16), np.diff(class_starts)
        )
        self.weights = np.zeros(ends[-1], np.float32) if weights is None else weights
        views = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.weights, ends), shapes)
        ]
        (
            self.embedding,
            self.inward,
            self.recurrent,
            self.bias,
            self.classes,
            self.members,
        ) = views

    @classmethod
    def untrained(
        cls, masses: np.ndarray, classes: int, width: int, seed: int
    ) -> Network:
        """A network that predicts each symbol in proportion to its mass, whatever came before.

        Classes get equal shares of the masses' square roots, so common symbols have small ones.
        """
        roots = np.sqrt(masses)
        shares = ((np.cumsum(roots) - roots) / roots.sum() * classes).astype(int)
        network = cls(
            np.append(np.unique(shares, return_index=True)[1], len(masses)), width
        )
        random = np.random.default_rng(seed)
        network.embedding[:] = random.normal(0, 0.1, network.embedding.shape)
        for matrix in (network.inward, network.recurrent):
            matrix[:] = random.uniform(-1, 1, matrix.shape) / np.sqrt(width)
        # The units start with memories from one word to dozens.
        network.bias[:width, 0] = np.linspace(-4, 1, width)
        class_masses = np.add.reduceat(masses, network.class_starts[:-1])
        network.classes[:, -1] = np.log(class_masses / masses.sum())
        network.members[:, -1] = np.log(masses / class_masses[network.class_of])
        return network

    def with_weights(self, weights: np.ndarray) -> Network:
        """A network of the same shape."""
        return Network(self.class_starts, self.width, weights)

    def __reduce__(self) -> tuple:
        return Network, (self.class_starts, self.width, self.weights)

    def log_likelihoods(self, lanes: np.ndarray, window: int) -> np.ndarray:
        """The natural log of each symbol's probability. ``lanes`` has one row per step."""
        result = np.empty(lanes.shape, self.weights.dtype)
        for steps, _, states, _ in self._windows(lanes, window):
            targets = lanes[steps].ravel()
            found = np.zeros(len(targets), self.weights.dtype)
            for layer, rows, places, picks in self._softmaxes(targets):
                found[places] += _softmax(
                    getattr(self, layer)[rows], states[places], picks
                )[0]
            result[steps] = found.reshape(-1, lanes.shape[1])
        return result

    def gradients(self, lanes: np.ndarray, window: int) -> Iterator[np.ndarray]:
        """Window by window, the gradient of the mean loss. The weights may change in between."""
        slope = self.with_weights(np.empty_like(self.weights))
        for steps, inputs, states, trace in self._windows(lanes, window):
            slope.weights[:] = 0
            targets = lanes[steps].ravel()
            state_slopes = np.zeros_like(states)
            for layer, rows, places, picks in self._softmaxes(targets):
                matrix = getattr(self, layer)[rows]
                own_states = states[places]
                _, errors = _softmax(matrix, own_states, picks)
                errors[picks, np.arange(len(picks))] -= 1
                getattr(slope, layer)[rows] = errors @ own_states
                state_slopes[places] += errors.T @ matrix
            self._backward(
                inputs, trace, state_slopes[:, :-1].reshape(*inputs.shape, -1), slope
            )
            yield slope.weights / len(targets)

    def _softmaxes(
        self, targets: np.ndarray
    ) -> Iterator[tuple[str, slice, slice | np.ndarray, np.ndarray]]:
        """One choice among the classes for all targets, then one among the members of each class.

        Each comes as a layer, its rows, the places of the targets concerned, and their choices.
        """
        classes = self.class_of[targets]
        yield "classes", slice(None), slice(None), classes
        for number, places in iter_groups(classes):
            start, end = self.class_starts[number : number + 2]
            yield "members", slice(start, end), places, targets[places] - start

    def _windows(
        self, lanes: np.ndarray, window: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, list[_Step]]]:
        """Each window's steps, inputs, states with a 1 appended, and trace."""
        width, kind = self.width, self.weights.dtype
        previous = np.vstack([np.full_like(lanes[:1], END), lanes[:-1]])
        state = np.zeros((width, lanes.shape[1]), kind)
        for steps in iter_slices(len(lanes), window):
            inputs, trace = previous[steps], []
            drives = self.inward @ self.embedding[inputs].transpose(0, 2, 1) + self.bias
            states = np.ones((*inputs.shape, width + 1), kind)
            for drive, goes_on, output in zip(
                drives, (inputs != END).astype(kind), states
            ):
                before = state * goes_on
                echo = self.recurrent @ before
                gates = 0.5 + 0.5 * np.tanh(0.5 * (drive[:-width] + echo[:-width]))
                update = gates[:width]
                reset = gates[width:]
                recalled = echo[-width:]
                proposal = np.tanh(drive[-width:] + reset * recalled)
                state = before + update * (proposal - before)
                output[:, :-1] = state.T
                trace.append(_Step(before, update, reset, recalled, proposal))
            yield steps, inputs, states.reshape(-1, width + 1), trace

    def _backward(
        self,
        inputs: np.ndarray,
        trace: list[_Step],
        state_slopes: np.ndarray,
        slope: Network,
    ) -> None:
        """Backpropagate through the steps of one window, into ``slope``."""
        embedded = self.embedding[inputs]
        goes_on = (inputs != END).astype(self.weights.dtype)
        input_slopes = np.empty((self.width, *inputs.shape), self.weights.dtype)
        carried = 0
        for time in reversed(range(len(trace))):
            before, update, reset, recalled, proposal = trace[time]
            total = np.add(state_slopes[time].T, carried, order="C")
            taken = total * update
            to_proposal = taken * (1 - proposal * proposal)
            to_recalled = to_proposal * reset
            to_update = taken * (1 - update) * (proposal - before)
            to_reset = to_recalled * (1 - reset) * recalled
            to_drive = np.concatenate([to_update, to_reset, to_proposal])
            to_echo = np.concatenate([to_update, to_reset, to_recalled])
            slope.inward += to_drive @ embedded[time]
            slope.recurrent += to_echo @ before.T
            slope.bias += to_drive.sum(axis=1, keepdims=True)
            input_slopes[:, time] = self.inward.T @ to_drive
            carried = (total - taken + self.recurrent.T @ to_echo) * goes_on[time]
        symbols = inputs.ravel().astype(np.intp)
        for unit, slopes in enumerate(input_slopes):
            slope.embedding[:, unit] = np.bincount(
                symbols, slopes.ravel(), len(self.embedding)
            )


def _softmax(
    matrix: np.ndarray, states: np.ndarray, picks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The log probability of each state's pick, and all probabilities with a column per state."""
    scores = matrix @ states.T
    scores -= scores.max(axis=0)
    picked = scores[picks, np.arange(len(picks))]
    totals = np.exp(scores, out=scores).sum(axis=0)
    scores *= 1 / totals
    return picked - np.log(totals), scores
