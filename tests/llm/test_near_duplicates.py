import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tiercast.llm import minhash
from tiercast.llm.minhash import CirculantMinHash, shingle_sets
from tiercast.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def brute_force_components(texts: list, threshold: Fraction) -> list[int]:
    """Return the lowest index in each text's connected component, using all-pairs Jaccard similarity."""
    shingles = list(map(corpus.shingles, texts))
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def test_signature_matches_minima_of_circularly_shifted_permutation():
    hasher = CirculantMinHash(bands=4, rows=5, universe_bits=10)
    (shingles,) = shingle_sets(pa.array([corpus.generate_text(700, 1)]))
    initial_perm, shifted_perms = minhash._permutations(10, 20, hasher.seed)
    circulant_perm = shifted_perms[:, 0]
    assert sorted(initial_perm) == sorted(circulant_perm) == list(range(1024))
    indices = initial_perm[shingles >> np.uint64(54)]
    assert hasher.signature(shingles).tolist() == [
        np.roll(circulant_perm, -shift)[indices].min() for shift in range(20)
    ]


def test_signature_match_rate_estimates_jaccard_similarity():
    hasher = CirculantMinHash.for_similarity(0.85)
    assert (1 - 0.85**hasher.rows) ** hasher.bands < 1e-6
    errors = []
    for seed in range(60):
        texts = [
            corpus.generate_text(300, seed),
            corpus.replace_words(
                corpus.generate_text(300, seed), *range(0, 300, 10 + seed)
            ),
        ]
        a, b = map(corpus.shingles, texts)
        signature_a, signature_b = map(hasher.signature, shingle_sets(pa.array(texts)))
        errors.append((signature_a == signature_b).mean() - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.012 and np.std(errors) < 0.04


def make_near_duplicate_texts() -> list[str]:
    """Build near-threshold duplicates, a transitive chain, texts sharing a passage, and two similar dense clusters."""
    rng = random.Random(0)
    base = corpus.generate_text(200, "base")
    chain = corpus.generate_text(200, "chain")
    passage = corpus.generate_text(90, "passage")
    variant = corpus.replace_words(base, 20, 60, 100, 140)
    texts = [
        corpus.replace_words(base, *rng.sample(range(200), rng.randint(1, 5)))
        for _ in range(90)
    ]
    texts += [f"{text} tail{i}" for text in (base, variant) for i in range(30)]
    texts += [
        corpus.replace_words(chain, *range(0, 20 * step, 10)) for step in range(10)
    ]
    texts += [
        f"{passage} {corpus.generate_text(rng.randint(4, 25), i)}" for i in range(60)
    ]
    words = [f"w{i}" for i in range(24)]
    texts += [" ".join(words), " ".join(words[:21]), " ".join(words[4:]), base, base]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("large", [False, True])
def test_groups_match_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("nothing_is_small")
    texts = make_near_duplicate_texts()
    actual = sorted(
        find_near_duplicate_groups(
            corpus.documents(spark, texts), 0.85, tile=16 if large else 256
        ).collect()
    )
    expected = brute_force_components(texts, Fraction(85, 100))
    assert [row[:4] for row in actual] == [
        (i, len(corpus.shingles(text)), expected[i], expected[i] == i)
        for i, text in enumerate(texts)
    ]


def test_grouping_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = sorted(corpus.EDGE_CASE_ROWS, key=lambda row: (row[0] is None, row[0]))
    component_ids = [
        rows[i][0]
        for i in brute_force_components([row[1] for row in rows], Fraction(4, 5))
    ]
    expected = Counter(
        (r[0], len(corpus.shingles(r[1])), component_id, r[0] == component_id)
        for r, component_id in zip(rows, component_ids)
    )
    assert (
        corpus.collect_row_counts(
            find_near_duplicate_groups(odd_docs),
            "doc_id",
            "n_shingles",
            "component_id",
            "kept",
        )
        == expected
    )
    assert drop_near_duplicates(no_docs).count() == 0


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    duplicates = sorted(
        row for row in corpus.UNIQUE_ROWS if len(corpus.spaced_words(row[1])) == 200
    )
    assert deduplicated_df.columns == odd_docs.columns and len(duplicates) == 4
    assert Counter(row[:5] for row in deduplicated_df.collect()) == Counter(
        set(corpus.EDGE_CASE_ROWS) - set(duplicates[1:])
    )
