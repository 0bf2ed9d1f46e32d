import math
import zlib
from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql.functions import col, lit, median

from tests.llm import corpus
from tiercast.llm.attention import Architecture, AttentionModel
from tiercast.llm.lm_scoring import score_documents, train_attention
from tiercast.llm.queries import language_model_scores

TINY_ARCHITECTURE = Architecture(
    stride=4, overlap=5, embeddings=9, width=6, hidden=5, fanout=3
)


@pytest.fixture
def model() -> AttentionModel:
    tiny_model = AttentionModel(np.arange(12) ** 2, TINY_ARCHITECTURE)
    tiny_model.weights = np.random.default_rng(0).normal(
        0, 0.6, len(tiny_model.weights)
    )
    return tiny_model


def log_probabilities(model: AttentionModel, *texts) -> np.ndarray:
    return model.log_probabilities(
        np.cumsum([0, *map(len, texts)]), np.concatenate(texts)
    )


def test_batched_attention_matches_per_token_reference(model):
    texts = [
        np.random.default_rng(length).integers(12, size=length)
        for length in (1, 4, 5, 23)
    ]
    layers = model._layers(model.weights)
    expected = []
    for text in texts:
        embedding_ids = [TINY_ARCHITECTURE.embeddings] * (
            TINY_ARCHITECTURE.overlap + 1
        ) + model.embedding_of[text].tolist()
        for i, target in enumerate(text):
            window = layers["embedding"][
                embedding_ids[
                    i - i % TINY_ARCHITECTURE.stride : i + TINY_ARCHITECTURE.overlap + 1
                ]
            ]
            attention = np.exp2(
                window @ (window[-1] @ layers["query"])
                + layers["distance"][: len(window)][::-1]
            )
            context = attention / attention.sum() @ window
            hidden = np.tanh(
                window[-1] @ layers["from_token"] + context @ layers["from_context"]
            )
            exp_logits = np.exp2(np.r_[1, hidden[1:]] @ layers["output"])
            probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
            group, member = divmod(model.class_of[target], TINY_ARCHITECTURE.fanout)
            expected.append(
                math.log(probs[0, group] * probs[1 + group, member])
                + model.log_within_class[target]
            )
    assert_allclose(log_probabilities(model, *texts), expected)


def test_next_token_probabilities_sum_to_one_and_scores_are_causal(model):
    scores = np.array(
        [
            log_probabilities(model, [3, 11, 0, 5, 7, 7, next_id])
            for next_id in range(12)
        ]
    )
    assert (
        np.exp(scores[:, -1]).sum() == pytest.approx(1)
        and np.ptp(scores[:, :-1], axis=0).max() < 1e-12
    )


def test_gradient_matches_finite_differences(model):
    text = np.random.default_rng(1).integers(12, size=14)
    gradient = model.gradient(
        model.weights, *model.windows(np.array([0, len(text)]), text)
    )
    base_log_prob = log_probabilities(model, text).sum()
    for i in range(len(gradient)):
        model.weights[i] += 1e-7
        loss_delta_bits = (
            base_log_prob - log_probabilities(model, text).sum()
        ) / math.log(2)
        assert loss_delta_bits / 1e-7 == pytest.approx(gradient[i], abs=1e-4)
        model.weights[i] -= 1e-7


def test_training_learns_long_range_dependency_and_is_partition_invariant(spark):
    texts = np.tile(np.random.default_rng(2).integers(8, size=(16_000, 4)), 24).astype(
        "<u2"
    )
    rows = [(i, text.tobytes()) for i, text in enumerate(texts[100:])]
    train_df = spark.createDataFrame(rows, "draw long, ids binary")
    trained, retrained = (
        train_attention(
            train_df.repartition(num_partitions).checkpoint(), 8, shard_ids=600_000
        )
        for num_partitions in (1, 5)
    )
    assert_array_equal(trained.weights, retrained.weights)
    assert -log_probabilities(trained, *texts[:100]).mean() < 0.25 * math.log(8)


def expected_unigram_scores(rows, is_held_out) -> Counter:
    tokenized_docs = [[*corpus.spaced_words(text), None] for _, text, *_ in rows]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if not is_held_out(row[0])
        for token in tokens
    )
    denominator = counts.total() + len(counts) + 1
    return Counter(
        (
            row[0],
            is_held_out(row[0]),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            round(
                math.fsum(
                    math.log10((counts[token] + 1) / denominator) for token in tokens
                ),
                4,
            ),
        )
        for row, tokens in zip(rows, tokenized_docs)
    )


def extract_base_scores(scores) -> Counter:
    return Counter((*row[:5], round(row.base_score, 4)) for row in scores)


@pytest.mark.parametrize("slots", [1, 200])
def test_scores_edge_cases_regardless_of_broadcast_slots(
    odd_docs, vocabulary, token_ids, slots
):
    scores = score_documents(
        odd_docs,
        col("doc_id") < 0,
        vocabulary,
        TINY_ARCHITECTURE,
        broadcast_slots=slots,
    ).collect()
    assert extract_base_scores(scores) == expected_unigram_scores(
        corpus.EDGE_CASE_ROWS, lambda doc_id: (doc_id or 0) < 0
    )
    assert Counter(row.n_subwords for row in scores) == Counter(
        len(token_ids(row[1])) for row in corpus.EDGE_CASE_ROWS
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_scoring_handles_empty_input_and_empty_training_set(spark, no_docs, vocabulary):
    assert score_documents(no_docs, lit(False), vocabulary).count() == 0
    (result,) = score_documents(
        corpus.documents(spark, ["a b"]), lit(True), vocabulary
    ).collect()
    assert result[:6] == (0, True, 3, 0, 0, 0.0) and -math.inf < result.score < 0


def test_held_out_perplexity_is_lower_for_high_quality_documents(spark, sample_root):
    sf_dir = str(sample_root / "sf0.01")
    scores = language_model_scores(spark, sf_dir).checkpoint()
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").collect()
    assert extract_base_scores(scores.collect()) == expected_unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    labelled_df = scores.where("held_out").join(
        spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id"
    )
    perplexity = dict(
        labelled_df.groupBy("quality").agg(median("perplexity")).collect()
    )
    assert perplexity[1] < 150 and perplexity[1] < perplexity[0]
