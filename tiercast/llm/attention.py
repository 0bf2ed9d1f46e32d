"""A small causal self-attention language model in NumPy: the part of training and scoring that runs inside a task.

One masked attention head with a learned weight per distance feeds a tanh layer and a hierarchical softmax:
P(id | context) = P(group | context) * P(class | group, context) * P(id | class). Frequent ids have an embedding and a
class to themselves; rare ones share them. Every id of the vocabulary has a positive probability, and they sum to one.
"""

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tiercast.llm.arrays import lengths_to_offsets, concat_ranges

# As many as BLAS multiplies without repacking them.
BATCH_WINDOWS = 224

_BLOCK_ROWS = 32
_MAX_SCORE = 30
_MAX_LOGIT = 60
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.99


@dataclass(frozen=True)
class Architecture:
    """A window scores ``stride`` ids and also sees the ``overlap`` ids before them, which the window before scored.

    The softmax has ``fanout`` groups of as many classes each. The embeddings' ``width`` is even.
    """

    stride: int = 16
    overlap: int = 8
    embeddings: int = 1024
    width: int = 16
    hidden: int = 16
    fanout: int = 16

    @property
    def window(self) -> int:
        return self.overlap + self.stride

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """With one head, ``query`` stands for query times key, and ``from_context`` for value times projection.

        The first ``output`` matrix chooses the group, and each of the others a class in one group.
        """
        return {
            "embedding": (self.embeddings + 1, self.width),
            "query": (self.width, self.width),
            "distance": (self.window,),
            "from_token": (self.width, self.hidden),
            "from_context": (self.width, self.hidden),
            "output": (1 + self.fanout, self.hidden, self.fanout),
        }


@dataclass(frozen=True)
class TrainingSchedule:
    """The rate at which a training pass starts, and the windows that each of its steps takes."""

    rate: float
    batch_windows: int = BATCH_WINDOWS


def assign_frequency_classes(counts: np.ndarray, classes: int) -> np.ndarray:
    """Deal the ids, most frequent first, into classes that each take an equal share of the counts that are left."""
    order = np.argsort(-counts, kind="stable")
    reached = lengths_to_offsets(counts[order])
    found = np.full(len(counts), classes - 1, np.int32)
    start = 0
    for number in range(min(classes - 1, len(counts))):
        share = (reached[-1] - reached[start]) // (classes - number)
        stop = min(
            len(counts),
            max(
                start + 1, np.searchsorted(reached, reached[start] + share, "right") - 1
            ),
        )
        found[order[start:stop]] = number
        start = stop
    return found


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """A product with ones, which is several times faster than ``sum`` along a short axis."""
    columns = matrix.shape[-1]
    return (matrix.reshape(-1, columns) @ np.ones(columns, matrix.dtype)).reshape(
        *matrix.shape[:-1], 1
    )


def _contiguous_transpose(matrices: np.ndarray) -> np.ndarray:
    """A transposed copy, since BLAS multiplies small matrices much faster when the second lies in rows."""
    return np.ascontiguousarray(matrices.mT)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``np.add.at(table, rows, values)``. NumPy is fast only on flat arrays, and adds two floats as one complex."""
    pairs = table.view(np.result_type(table, 1j))
    cells = np.arange(pairs.size).reshape(pairs.shape).take(rows, axis=0)
    np.add.at(pairs.ravel(), cells.ravel(), values.view(pairs.dtype).ravel())


class _Attention:
    """A batch of windows taken through the attention head and the tanh layer. All exponentials are to base two."""

    def __init__(
        self, layers: dict[str, np.ndarray], inputs: np.ndarray, distances: np.ndarray
    ):
        self.layers = layers
        self.inputs = inputs
        self.distances = distances
        self.keys = layers["embedding"].take(inputs, axis=0)
        self.shape = (len(inputs), distances.shape[1], self.keys.shape[2])
        self.tokens = self.keys[:, -distances.shape[1] :].reshape(-1, self.shape[2])
        self.queries = (self.tokens @ layers["query"]).reshape(self.shape)
        odds = self.keys @ _contiguous_transpose(self.queries)
        np.exp2(odds.clip(-_MAX_SCORE, _MAX_SCORE, out=odds), out=odds)
        odds *= np.exp2(layers["distance"].clip(-_MAX_SCORE, _MAX_SCORE))[distances] * (
            distances >= 0
        )
        self.odds = odds
        self.scale = 1 / (odds.mT @ np.ones(self.keys.shape[1:], odds.dtype)).reshape(
            self.tokens.shape
        )
        self.context = (odds.mT @ self.keys).reshape(self.tokens.shape)
        self.context *= self.scale
        self.hidden = self.tokens @ layers["from_token"]
        self.hidden += self.context @ layers["from_context"]
        np.tanh(self.hidden, out=self.hidden)
        # The constant unit gives every group and class a bias.
        self.hidden[:, 0] = 1

    def backward(self, d_hidden: np.ndarray, into: dict[str, np.ndarray]) -> None:
        d_hidden *= 1 - self.hidden * self.hidden
        d_context = d_hidden @ _contiguous_transpose(self.layers["from_context"])
        d_context *= self.scale
        d_scores = self.keys @ _contiguous_transpose(d_context.reshape(self.shape))
        means = _row_sums(d_context * self.context).reshape(self.shape[0], 1, -1)
        d_scores -= means.repeat(len(self.distances), axis=1)
        d_scores *= self.odds
        d_scores *= math.log(2)
        d_queries = (d_scores.mT @ self.keys).reshape(self.tokens.shape)
        d_tokens = d_hidden @ _contiguous_transpose(self.layers["from_token"])
        d_tokens += d_queries @ _contiguous_transpose(self.layers["query"])
        d_keys = self.odds @ d_context.reshape(self.shape)
        d_keys += d_scores @ self.queries
        d_keys[:, -self.shape[1] :] += d_tokens.reshape(self.shape)
        _scatter_add_rows(into["embedding"], self.inputs, d_keys)
        by_place = np.ones(self.shape[0], d_scores.dtype) @ d_scores.reshape(
            self.shape[0], -1
        )
        np.add.at(into["distance"], self.distances.ravel(), by_place)
        into["query"][:] = self.tokens.T @ d_queries
        into["from_token"][:] = self.tokens.T @ d_hidden
        into["from_context"][:] = self.context.T @ d_hidden


class _Softmax:
    """The odds of every group, and of the classes in the target's own, after each row of ``hidden``.

    Rows are gathered into blocks that share a group, so that one batched product serves all groups.
    """

    def __init__(self, output: np.ndarray, hidden: np.ndarray, targets: np.ndarray):
        fanout = output.shape[2]
        classes = np.maximum(targets, 0)
        groups = (classes // fanout).astype(np.uint8)
        order = np.argsort(groups, kind="stable")
        counts = np.bincount(groups, minlength=fanout)
        padding = -counts % _BLOCK_ROWS
        self.block_groups = np.repeat(
            np.arange(fanout), (counts + padding) // _BLOCK_ROWS
        )
        self.places = np.empty_like(order)
        self.places[order] = np.arange(len(order)) + np.repeat(
            np.cumsum(padding) - padding, counts
        )
        rows = np.zeros(len(self.block_groups) * _BLOCK_ROWS, np.int64)
        rows[self.places] = np.arange(len(order))
        self.blocks = hidden.take(rows, axis=0).reshape(
            -1, _BLOCK_ROWS, hidden.shape[1]
        )
        self.matrices = np.concatenate(
            [np.broadcast_to(output[0], output[1:].shape), output[1:]], axis=2
        )
        self.odds = (
            self.blocks @ self.matrices.take(self.block_groups, axis=0)
        ).reshape(-1, fanout)
        self.totals = _row_sums(np.exp2(self.odds, out=self.odds)).ravel()
        self.real = targets >= 0
        self.lines = np.stack([2 * self.places, 2 * self.places + 1])
        self.chosen = self.lines * fanout + np.stack(
            [groups, classes - groups.astype(classes.dtype) * fanout]
        )

    def bits(self) -> np.ndarray:
        """Minus log2 of the probability of each target's class."""
        return np.log2(self.totals.take(self.lines) / self.odds.take(self.chosen)).sum(
            axis=0
        )

    def backward(self, into: np.ndarray) -> np.ndarray:
        """Write the gradient of the real targets' summed ``bits`` by the output, and return that by ``hidden``."""
        totals = self.totals.take(self.lines)
        self.odds.ravel()[self.chosen] -= totals
        scale = np.zeros_like(self.totals)
        scale[self.lines] = self.real / totals
        self.odds *= scale[:, None]
        d_logits = self.odds.reshape(len(self.blocks), _BLOCK_ROWS, -1)
        membership = (
            self.block_groups == np.arange(len(self.matrices))[:, None]
        ).astype(d_logits.dtype)
        by_group = (
            membership @ (self.blocks.mT @ d_logits).reshape(len(d_logits), -1)
        ).reshape(self.matrices.shape)
        of_groups, into[1:] = np.split(by_group, 2, axis=2)
        into[0] = of_groups.sum(axis=0)
        d_blocks = d_logits @ _contiguous_transpose(self.matrices).take(
            self.block_groups, axis=0
        )
        return d_blocks.reshape(-1, d_blocks.shape[2]).take(self.places, axis=0)


class _Adam:
    """Adam's running moments, updated in place."""

    def __init__(self, weights: np.ndarray):
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)
        self.steps = 0

    def step(self, gradient: np.ndarray, rate: float) -> np.ndarray:
        """What to subtract from the weights. It overwrites ``gradient``."""
        self.steps += 1
        # The offset keeps the moments of unused embeddings from decaying into slow subnormal numbers.
        gradient += 1e-12
        self.mean *= _ADAM_BETA1
        self.mean += gradient
        self.square *= _ADAM_BETA2
        self.square += np.square(gradient, out=gradient)
        np.sqrt(self.square, out=gradient)
        gradient += 1e-3
        np.divide(self.mean, gradient, out=gradient)
        mean_share, square_share = (
            (1 - decay) / (1 - decay**self.steps)
            for decay in (_ADAM_BETA1, _ADAM_BETA2)
        )
        gradient *= rate * mean_share / math.sqrt(square_share)
        return gradient


class AttentionModel:
    """The model for a vocabulary whose ids occur ``counts`` times in the training texts. ``weights`` is one vector."""

    def __init__(
        self,
        counts: np.ndarray,
        architecture: Architecture = Architecture(),
        seed: int = 0,
    ):
        self.architecture = architecture
        smoothed = counts + 1
        self.embedding_of = assign_frequency_classes(smoothed, architecture.embeddings)
        self.class_of = assign_frequency_classes(smoothed, architecture.fanout**2)
        self.log_within_class = np.log(
            smoothed / np.bincount(self.class_of, smoothed)[self.class_of]
        )
        scored = np.arange(architecture.overlap, architecture.window)
        self.distances = scored - np.arange(architecture.window)[:, None]
        size = sum(map(math.prod, architecture.shapes().values()))
        self.weights = (
            np.random.default_rng(seed)
            .normal(0, architecture.width**-0.5, size)
            .astype(np.float32)
        )
        layers = self._layers(self.weights)
        layers["distance"][:] = -0.35 * np.abs(np.arange(architecture.window) - 1)
        layers["output"][:] = 0
        # The biases start at the class frequencies, which the hidden units would otherwise saturate to express.
        masses = (
            np.bincount(self.class_of, smoothed, architecture.fanout**2).reshape(
                architecture.fanout, -1
            )
            + 1e-9
        )
        masses = np.vstack([masses.sum(axis=1), masses])
        layers["output"][:, 0] = np.log2(
            masses / masses.max(axis=1, keepdims=True)
        ).clip(-_MAX_SCORE)

    def _layers(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        layers = {}
        for name, shape in self.architecture.shapes().items():
            layers[name] = vector[: math.prod(shape)].reshape(shape)
            vector = vector[math.prod(shape) :]
        return layers

    def windows(
        self, offsets: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The embedding rows that each window sees, and the classes that it predicts; -1 after a document's end.

        Every id is a target once. A window stays inside its document, before which it sees a start marker.
        """
        shape = self.architecture
        lengths = np.diff(offsets)
        counts = -(-lengths // shape.stride)
        lead = -(-(shape.overlap + 1) // shape.stride)
        rows = lengths_to_offsets(counts + lead)
        places = concat_ranges((rows[:-1] + lead) * shape.stride, lengths)
        seen = np.full((rows[-1] + lead + 1) * shape.stride, shape.embeddings, np.int32)
        seen[places] = self.embedding_of.take(ids)
        wanted = np.full(rows[-1] * shape.stride, -1, np.int32)
        wanted[places] = self.class_of.take(ids)
        used = concat_ranges(rows[:-1] + lead, counts)
        inputs = sliding_window_view(seen, shape.window)[
            used * shape.stride - shape.overlap - 1
        ]
        return inputs, wanted.reshape(-1, shape.stride)[used]

    def gradient(
        self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """The gradient of the bits that a batch's targets cost."""
        gradient = np.zeros_like(weights)
        layers = self._layers(weights)
        parts = self._layers(gradient)
        attention = _Attention(layers, inputs, self.distances)
        d_hidden = _Softmax(
            layers["output"], attention.hidden, targets.ravel()
        ).backward(parts["output"])
        attention.backward(d_hidden, parts)
        return gradient

    def trained_on(
        self, offsets: np.ndarray, ids: np.ndarray, pace: TrainingSchedule, seed: int
    ) -> np.ndarray:
        """The weights after one pass of Adam over all windows of the documents, at a rate that falls to zero."""
        inputs, targets = self.windows(offsets, ids)
        order = np.random.default_rng(seed).permutation(len(inputs))
        batches = np.array_split(order, -(-len(order) // pace.batch_windows))
        weights = self.weights.copy()
        output = self._layers(weights)["output"]
        limit = np.full_like(output, _MAX_LOGIT / self.architecture.hidden)
        limit[:, 0] = _MAX_SCORE
        adam = _Adam(weights)
        for done, batch in enumerate(batches):
            gradient = self.gradient(
                weights, inputs.take(batch, axis=0), targets.take(batch, axis=0)
            )
            weights -= adam.step(gradient, pace.rate * (1 - done / len(batches)))
            # Hidden units lie within -1 and 1, so this bounds the logits and their exponentials stay finite.
            output.clip(-limit, limit, out=output)
        return weights

    def log_probabilities(self, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The natural log of each id's probability, given the ids before it in its window."""
        inputs, targets = self.windows(offsets, ids)
        layers = self._layers(self.weights)
        bits = np.empty(targets.shape, self.weights.dtype)
        for start in range(0, len(inputs), BATCH_WINDOWS):
            batch = slice(start, start + BATCH_WINDOWS)
            hidden = _Attention(layers, inputs[batch], self.distances).hidden
            bits[batch] = (
                _Softmax(layers["output"], hidden, targets[batch].ravel())
                .bits()
                .reshape(-1, bits.shape[1])
            )
        return self.log_within_class.take(ids) - math.log(2) * bits[targets >= 0]
