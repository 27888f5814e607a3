"""A gated recurrent language model in NumPy (Cho et al., 2014), for use inside tasks.

A symbol is predicted in two steps, first its class and then its place in the class (Goodman,
2001), so a prediction costs about twice the root of the vocabulary. Symbol 0 ends a document: as
an input it clears the state. Activations have one column per lane or token, which keeps the
element-wise loops long. A constant row of ones carries the biases.
"""

from typing import NamedTuple

import numpy as np

from tickmart.llm.arrays import offsets_of

END_SYMBOL = 0

_SCORING_BATCH_SIZE = 4096
_MAX_LANES = 256
_MIN_UPDATES = 48


class GruShape(NamedTuple):
    """The sizes of a network. Symbol ``s`` has place ``s % class_size`` in its class."""

    embedding: int = 16
    hidden: int = 16
    classes: int = 32
    class_size: int = 48

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    @property
    def tensors(self) -> list[tuple[int, ...]]:
        return [
            (self.symbols, self.embedding),
            (3 * self.hidden, self.embedding),
            (3 * self.hidden, self.hidden + 1),
            (self.classes, self.hidden + 1),
            (self.classes, self.class_size, self.hidden + 1),
        ]


class _ForwardCache(NamedTuple):
    """What the forward pass over a window of steps leaves for the backward pass."""

    embedded: np.ndarray
    carried: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    proposed: np.ndarray
    after: np.ndarray

    def outputs(self) -> np.ndarray:
        """The state after each token as a row, in the order of the flattened inputs."""
        steps, hidden, lanes = self.after.shape
        rows = np.ones((steps, lanes, hidden + 1), self.after.dtype)
        rows[:, :, :hidden] = self.after.transpose(0, 2, 1)
        return rows.reshape(-1, hidden + 1)


class Gru:
    """A network whose tensors are views of one flat vector, so that copies are easy to average."""

    def __init__(self, shape: GruShape, values: np.ndarray):
        self.shape, self.values = shape, values
        parts = np.split(
            values, np.cumsum([np.prod(sizes) for sizes in shape.tensors])[:-1]
        )
        tensors = [part.reshape(sizes) for part, sizes in zip(parts, shape.tensors)]
        (
            self.embeddings,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_place,
        ) = tensors

    def __reduce__(self):
        return Gru, (self.shape, self.values)

    @classmethod
    def initial(cls, shape: GruShape, counts: np.ndarray, seed: int = 0) -> "Gru":
        """A random network that predicts each symbol in proportion to its positive count."""
        random = np.random.default_rng(seed)
        net = cls(shape, np.zeros(sum(map(np.prod, shape.tensors)), np.float32))
        net.embeddings[:] = random.normal(0, 0.3, net.embeddings.shape)
        net.from_input[:] = random.normal(
            0, shape.embedding**-0.5, net.from_input.shape
        )
        net.from_state[:] = random.normal(
            0, 0.5 * shape.hidden**-0.5, net.from_state.shape
        )
        net.from_state[: shape.hidden, -1] = -1
        by_class = counts.reshape(shape.classes, shape.class_size)
        net.to_class[:, -1] = np.log(by_class.sum(axis=1) / counts.sum())
        net.to_place[:, :, -1] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        return net

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The natural log-probability of each whole document of a sequence.

        Documents run side by side, longest first, and carry their state from window to window.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[:-1][order]
        sizes = np.diff(offsets)[order]
        inputs = np.append(END_SYMBOL, symbols)
        totals = np.zeros(len(order))
        state = np.zeros((self.shape.hidden, len(order)), self.values.dtype)
        done = 0
        while lanes := np.count_nonzero(sizes > done):
            steps = np.arange(
                done, min(done + _SCORING_BATCH_SIZE // lanes + 1, sizes[0])
            )[:, None]
            inside = steps < sizes[:lanes]
            places = np.where(inside, starts[:lanes] + steps, 0)
            window = self._forward(inputs[places], state[:, :lanes])
            scores = self._predict(window.outputs(), symbols[places].ravel())[0]
            totals[order[:lanes]] += (scores.reshape(inside.shape) * inside).sum(
                0, np.float64
            )
            state, done = window.after[-1], done + len(steps)
        return totals

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of the weighted loss of a window of steps by lanes, and its last state.

        Nothing flows back into ``state``: this is where backpropagation is truncated.
        """
        result = Gru(self.shape, np.zeros_like(self.values))
        window = self._forward(inputs, state)
        by_row = self._predict(
            window.outputs(), targets.ravel(), weights.ravel(), result
        )[1]
        by_output = by_row.reshape(*inputs.shape, -1)[:, :, :-1].transpose(0, 2, 1)
        self._backward(inputs, window, np.ascontiguousarray(by_output), result)
        return result.values, window.after[-1]

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        (steps, lanes), size, dtype = inputs.shape, self.shape.hidden, self.values.dtype
        embedded = self.embeddings.take(inputs, axis=0)
        driven = self.from_input @ embedded.transpose(0, 2, 1)
        carried = (inputs != END_SYMBOL).astype(dtype)
        before = np.ones((steps, size + 1, lanes), dtype)
        gates = np.empty_like(driven)
        proposed, after = np.empty((2, steps, size, lanes), dtype)
        for step in range(steps):
            old = np.multiply(state, carried[step], out=before[step, :size])
            gate = np.dot(self.from_state, before[step], out=gates[step])
            both = gate[: 2 * size]
            both += driven[step, : 2 * size]
            np.tanh(both, out=both)
            both *= 0.5
            both += 0.5
            new = np.multiply(
                gate[size : 2 * size], gate[2 * size :], out=proposed[step]
            )
            new += driven[step, 2 * size :]
            np.tanh(new, out=new)
            state = np.subtract(new, old, out=after[step])
            state *= gate[:size]
            state += old
        return _ForwardCache(embedded, carried, before, gates, proposed, after)

    def _backward(
        self,
        inputs: np.ndarray,
        window: _ForwardCache,
        by_output: np.ndarray,
        result: "Gru",
    ) -> None:
        size = self.shape.hidden
        by_driven = np.empty_like(window.gates)
        by_gates = np.empty_like(window.gates[0])
        to_state = np.ascontiguousarray(self.from_state[:, :size].T)
        flowing = 0
        for step in reversed(range(len(inputs))):
            update, reset, recalled = window.gates[step].reshape(3, size, -1)
            by_update, by_reset, by_new = by_driven[step].reshape(3, size, -1)
            new = window.proposed[step]
            old = window.before[step, :size]
            by_state = by_output[step] + flowing
            taken = by_state * update
            np.multiply(taken, 1 - new * new, out=by_new)
            np.multiply(taken * (new - old), 2 - 2 * update, out=by_update)
            by_recalled = np.multiply(by_new, reset, out=by_gates[2 * size :])
            np.multiply(by_recalled * recalled, 2 - 2 * reset, out=by_reset)
            by_gates[: 2 * size] = by_driven[step, : 2 * size]
            result.from_state += by_gates @ window.before[step].T
            flowing = (by_state - taken + to_state @ by_gates) * window.carried[step]
        result.from_input += (by_driven @ window.embedded).sum(axis=0)
        by_embedded = (self.from_input.T @ by_driven).transpose(1, 0, 2)
        for column, values in zip(result.embeddings.T, by_embedded):
            column += np.bincount(inputs.ravel(), values.ravel(), self.shape.symbols)

    def _predict(
        self,
        outputs: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray | None = None,
        result: "Gru | None" = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """The targets' log-probabilities and, given weights, the loss's gradient by the outputs.

        The gradient by the two output layers then goes to ``result``.
        """
        classes, places = np.divmod(targets, self.shape.class_size)
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        bounds = offsets_of(np.bincount(classes)).tolist()
        groups = [
            (n, slice(a, b))
            for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
            if a < b
        ]
        outputs = outputs.take(order, axis=0)
        weights = None if weights is None else weights[order]
        of_class = self.to_class @ outputs.T
        of_place = np.empty((self.shape.class_size, len(order)), outputs.dtype)
        for number, members in groups:
            np.matmul(
                self.to_place[number], outputs[members].T, out=of_place[:, members]
            )
        scores = _log_softmax(of_class, classes[order], weights)
        scores += _log_softmax(of_place, places[order], weights)
        if weights is None:
            return scores[back], None
        result.to_class += of_class @ outputs
        by_output = of_class.T @ self.to_class
        for number, members in groups:
            result.to_place[number] = of_place[:, members] @ outputs[members]
            by_output[members] += of_place[:, members].T @ self.to_place[number]
        return scores[back], by_output.take(back, axis=0)


def _log_softmax(
    logits: np.ndarray, chosen: np.ndarray, weights: np.ndarray | None
) -> np.ndarray:
    """The log-probability of each column's chosen row. With weights, logits become gradients."""
    flat = logits.reshape(-1)
    cells = chosen * logits.shape[1] + np.arange(len(chosen))
    logits -= logits.max(axis=0)
    picked = flat[cells]
    totals = np.exp(logits, out=logits).sum(axis=0)
    if weights is not None:
        logits *= weights / totals
        flat[cells] -= weights
    return picked - np.log(totals)


class GruTrainer:
    """Trains its own copy of a network with Adam and truncated backpropagation through time."""

    def __init__(self, start: Gru, rate: float, window: int):
        self.net = Gru(start.shape, start.values.copy())
        self._rate = rate
        self._window = window
        self._mean, self._square = np.zeros((2, len(start.values)), start.values.dtype)
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Take every symbol of a sequence of documents as a target once, in parallel lanes."""
        lanes = int(
            np.clip(len(symbols) // (self._window * _MIN_UPDATES), 1, _MAX_LANES)
        )
        dtype = self.net.values.dtype

        def in_lanes(values: np.ndarray) -> np.ndarray:
            padded = np.pad(values, (0, -len(values) % lanes))
            return np.ascontiguousarray(padded.reshape(lanes, -1).T)

        inputs = in_lanes(np.append(END_SYMBOL, symbols[:-1]))
        targets = in_lanes(symbols)
        weights = in_lanes(np.full(len(symbols), 1 / (lanes * self._window), dtype))
        state = np.zeros((self.net.shape.hidden, lanes), dtype)
        for start in range(0, len(inputs), self._window):
            part = slice(start, start + self._window)
            gradient, state = self.net.gradient(
                inputs[part], targets[part], weights[part], state
            )
            self._update(gradient / max(1.0, float(np.linalg.norm(gradient))))

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        # The tiny floors keep the moments of unused weights from decaying into slow subnormals.
        self._mean += 0.1 * (gradient - self._mean) + 1e-20
        self._square += 0.01 * (gradient * gradient - self._square) + 1e-20
        rate = self._rate * (1 - 0.99**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        self.net.values -= rate * self._mean / (np.sqrt(self._square) + 1e-5)
