"""Tests for the encoder's entry lookup table. All token ids are synthetic."""

import numpy as np

from tiercast.llm.context_model import ESCAPE, ID_BITS, ContextModel, EncoderLookup


def test_lookup_stores_no_keys_and_only_returns_entries_for_queried_state():
    ids = np.random.default_rng(0).zipf(1.2, 200_000) % 300
    model = ContextModel(300, ids[:-2] << 2 * ID_BITS | ids[1:-1] << ID_BITS | ids[2:])
    lookup = EncoderLookup(model)
    states, query_ids = np.divmod(np.arange(300 * len(model.totals)), 300)
    entries = lookup(states, query_ids)
    result_ids = model.entries[entries, 2]
    assert np.array_equal(np.searchsorted(model.escapes, entries), states)
    assert ((result_ids == query_ids) | (result_ids == ESCAPE)).all()
    assert np.count_nonzero(result_ids == query_ids) > 0.8 * np.count_nonzero(
        model.entries[:, 2] != ESCAPE
    )
    assert not any(
        np.size(value) == len(model.entries) for value in vars(lookup).values()
    )
