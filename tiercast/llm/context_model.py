"""Context model for the range coder: interpolated order-0, order-1 and order-2 predictions of the next token id.

A token's probability in a context recursively interpolates its discounted count with its probability in the next
shorter context. The shorter context gets more weight when the longer one is rare or has many distinct successors. The
remaining mass goes to an escape symbol, which backs off one order for unseen tokens, ending at a uniform distribution.

The contexts of all orders are the states of one automaton, so coding a token takes only a few table lookups.
"""

from dataclasses import dataclass

import numpy as np

from tiercast.llm.arrays import (
    distinct_counts,
    fibonacci_hash,
    lengths_to_offsets,
    run_starts,
)

ID_BITS = 20
ESCAPE = -1
UNIFORM_STATE = 0

_DISCOUNT = 0.75
_MIN_CONTEXT_COUNT = 16


def last_ids(ngrams: np.ndarray, count: int) -> np.ndarray:
    """Extract the last ``count`` ids from bit-packed n-grams."""
    return ngrams & (1 << ID_BITS * count) - 1


@dataclass(frozen=True)
class _NgramCounts:
    """The distinct n-grams of one order, their counts, and the indices of their suffixes in the next lower order."""

    grams: np.ndarray
    counts: np.ndarray
    shorter: np.ndarray


def _count_ngrams_by_order(history: np.ndarray) -> list[_NgramCounts]:
    """Count n-grams for orders 0, 1 and 2.

    Lower orders are only used after an escape, so they use continuation counts (distinct contexts), not raw counts.
    A bigram becomes a context only when it is frequent enough to predict better than its last token alone.
    """
    trigrams, counts = distinct_counts(history)
    bigrams, bigram_counts = distinct_counts(last_ids(trigrams, 2))
    ids, id_counts = distinct_counts(last_ids(bigrams, 1))
    orders = [
        _NgramCounts(ids, id_counts, ids),
        _NgramCounts(
            bigrams, bigram_counts, np.searchsorted(ids, last_ids(bigrams, 1))
        ),
    ]
    starts = run_starts(trigrams >> ID_BITS)
    is_frequent = np.repeat(
        np.add.reduceat(counts, starts) >= _MIN_CONTEXT_COUNT,
        np.diff(starts, append=len(trigrams)),
    )
    if is_frequent.any():
        trigrams = trigrams[is_frequent]
        orders.append(
            _NgramCounts(
                trigrams,
                counts[is_frequent],
                np.searchsorted(bigrams, last_ids(trigrams, 2)),
            )
        )
    return orders


class ContextModel:
    """Coding intervals learned from packed ``trigrams``. The distribution is uniform if there are no trigrams.

    For each state, ``entries`` has a ``(low, width, id, next state)`` row per observed token, then an escape row.
    A state's intervals cover the range from ``0`` to ``totals[state]``.
    """

    def __init__(self, vocabulary_size: int, trigrams: np.ndarray):
        all_ids = np.arange(vocabulary_size)
        self._parts = []
        self._states = 0
        next_states = np.full(vocabulary_size, UNIFORM_STATE + (trigrams.size > 0))
        self._add_states(
            np.array([0]), all_ids, np.ones_like(all_ids), next_states, 0, UNIFORM_STATE
        )
        probs = np.full(vocabulary_size, 1 / vocabulary_size)
        ngram_states = np.full(vocabulary_size, UNIFORM_STATE)
        orders = _count_ngrams_by_order(trigrams) if trigrams.size else []
        context_starts = [run_starts(order.grams >> ID_BITS) for order in orders]
        for level, (order, starts) in enumerate(zip(orders, context_starts)):
            num_successors = np.diff(starts, append=len(order.grams))
            state = np.repeat(np.arange(len(starts)), num_successors)
            context_counts = np.add.reduceat(order.counts, starts)
            probs = (
                order.counts
                - _DISCOUNT
                + _DISCOUNT * num_successors[state] * probs[order.shorter]
            ) / context_counts[state]
            scale = np.minimum(2 * context_counts + 2, 8 * num_successors + 256)
            widths = np.maximum(1, (probs * scale[state] + 0.5).astype(np.int64))
            escape_widths = np.maximum(1, scale - np.add.reduceat(widths, starts))
            next_states = next_states[order.shorter]
            if level + 1 < len(orders):
                contexts = orders[level + 1].grams[context_starts[level + 1]] >> ID_BITS
                index = np.searchsorted(contexts[:-1], order.grams)
                next_states = np.where(
                    contexts[index] == order.grams,
                    self._states + len(starts) + index,
                    next_states,
                )
            backoff_states = ngram_states[order.shorter[starts]]
            ngram_states = self._states + state
            self._add_states(
                starts,
                last_ids(order.grams, 1),
                widths,
                next_states,
                escape_widths,
                backoff_states,
            )
            if level == 1:
                self._after_pair = (order.grams, next_states)
        self.entries, self.totals, self._sizes = map(np.concatenate, zip(*self._parts))
        self.escapes = np.cumsum(self._sizes) - 1

    def _add_states(
        self, starts, ids, widths, next_states, escape_widths, backoff_states
    ) -> None:
        """Append states whose ids begin at ``starts``, each ending with an escape entry to its backoff state."""
        sizes = np.diff(starts, append=len(ids)) + 1
        escape_indices = np.cumsum(sizes) - 1
        is_id = np.ones(escape_indices[-1] + 1, bool)
        is_id[escape_indices] = False
        id_indices = np.flatnonzero(is_id)
        entries = np.empty((len(is_id), 4), np.int32)
        for column, (id_values, escape_values) in enumerate(
            ((widths, escape_widths), (ids, ESCAPE), (next_states, backoff_states)), 1
        ):
            entries[:, column][id_indices] = id_values
            entries[:, column][escape_indices] = escape_values
        cum_widths = lengths_to_offsets(entries[:, 1])
        state_offsets = cum_widths[escape_indices + 1 - sizes]
        entries[:, 0] = cum_widths[:-1] - np.repeat(state_offsets, sizes)
        self._parts.append(
            (entries, cum_widths[escape_indices + 1] - state_offsets, sizes)
        )
        self._states += len(starts)

    def states_after(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the state of the longest known context after each trigram, which must come from the training data."""
        bigrams, next_states = self._after_pair
        return next_states[np.searchsorted(bigrams, last_ids(trigrams, 2))]


class DecoderLookup:
    """Lookup table from a state and code value to the entry whose interval contains that value."""

    def __init__(self, model: ContextModel):
        self._bases = lengths_to_offsets(model.totals)
        self._owners = np.repeat(
            np.arange(len(model.entries), dtype=np.int32), model.entries[:, 1]
        )

    def __call__(self, states: np.ndarray, code_values: np.ndarray) -> np.ndarray:
        return self._owners.take(self._bases.take(states) + code_values)


class EncoderLookup:
    """Hash table from a state and token id to its entry, falling back to the state's escape entry.

    On a collision, the entry with the widest interval keeps the slot. The others escape, which costs a few bits but
    still decodes correctly. An id maps to a different slot in each state, so a matching id implies a matching state.
    Each id's slots are contiguous, which improves CPU cache locality for frequent ids.
    """

    def __init__(self, model: ContextModel):
        uniform_escape = model.escapes[UNIFORM_STATE]
        states = np.repeat(
            np.arange(len(model.totals)), np.diff(model.escapes, prepend=-1)
        )
        hash_bits = (4 * len(model.entries)).bit_length()
        self._escapes = model.escapes
        self._ids = model.entries.ravel()[2:]
        self._first_slots = fibonacci_hash(np.arange(uniform_escape), hash_bits)
        self._table = np.full(
            (1 << hash_bits) + len(model.totals), uniform_escape, np.int32
        )
        learned = np.flatnonzero(
            (states > UNIFORM_STATE) & (model.entries[:, 2] != ESCAPE)
        )
        by_width = learned[
            np.argsort(
                np.minimum(model.entries[learned, 1], 255).astype(np.uint8),
                kind="stable",
            )
        ]
        self._table.put(
            self._first_slots.take(model.entries[by_width, 2]) + states[by_width],
            by_width,
        )

    def __call__(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        entries = self._table.take(self._first_slots.take(ids) + states).astype(
            np.int64
        )
        (misses,) = (self._ids.take(4 * entries) != ids).nonzero()
        states = states[misses]
        entries[misses] = np.where(
            states == UNIFORM_STATE, ids[misses], self._escapes[states]
        )
        return entries
