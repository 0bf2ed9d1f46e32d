"""Score documents with a self-attention language model trained on the same corpus.

Training runs for one epoch over all token ids of the training documents. Documents are hash-partitioned into shards,
which are processed in rounds of geometrically increasing size. In each round, every shard trains its own model replica
and Spark averages the weights. Sharding depends only on the data, so the model is reproducible on any cluster.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tiercast.llm.arrays import to_binary_array, to_struct_array, from_binary_array
from tiercast.llm.attention import Architecture, AttentionModel, TrainingSchedule
from tiercast.llm.text import map_slices, prepare_workers, iter_slices, normalize_text
from tiercast.llm.tokens import Vocabulary
from tiercast.llm.unigram import BROADCAST_SLOTS, fit_unigram
from tiercast.schema import SEED
from tiercast.session import materialize_as_parquet

SHARD_IDS = 2_000_000

_SCORING_BATCH_BYTES = 1 << 18
_GROWTH_FACTOR = 6
# The first shard starts from random weights and needs many steps; later ones refine a shared model.
_INITIAL_SCHEDULE = TrainingSchedule(0.02, batch_windows=48)
_LATER_SCHEDULE = TrainingSchedule(0.008)
# Sum weights as fixed-point integers at this resolution so the model doesn't depend on summation order.
_WEIGHT_UNIT = 2.0**-24


def _id_dtype(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def subword_ids(vocabulary: Vocabulary, text: Column | str = "text") -> Column:
    """Tokenize the full text and pack its token ids, including the end-of-text token, into a binary value."""

    def encode(texts: pa.Array) -> pa.Array:
        offsets, ids = vocabulary.encode(texts)
        return to_binary_array(offsets, ids.astype(_id_dtype(vocabulary.size)))

    return map_slices(encode, "binary", normalize_text(text))


def _count_ids(
    vocabulary_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(vocabulary_size, np.int64)
    for batch in batches:
        for chunk in iter_slices(batch["ids"]):
            counts += np.bincount(
                from_binary_array(chunk, _id_dtype(vocabulary_size))[1],
                minlength=vocabulary_size,
            )
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _train_and_average_weights(
    shards: DataFrame, model: Broadcast, schedule: TrainingSchedule, seed: int
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        documents = shard.sort_by("draw")["ids"].combine_chunks()
        offsets, ids = from_binary_array(
            documents, _id_dtype(len(model.value.class_of))
        )
        weights = model.value.trained_on(
            offsets, ids, schedule, seed + shard["shard"][0].as_py()
        )
        return pa.table(
            {
                "place": np.arange(len(weights)),
                "units": np.rint(weights / _WEIGHT_UNIT).astype(np.int64),
            }
        )

    shard_weights = shards.groupBy("shard").applyInArrow(
        train_shard, "place bigint, units bigint"
    )
    mean_weights = (
        shard_weights.groupBy("place")
        .agg((F.sum("units") / count("*")).alias("units"))
        .toArrow()
    )
    weights = model.value.weights.copy()
    weights[mean_weights["place"].to_numpy()] = (
        mean_weights["units"].to_numpy() * _WEIGHT_UNIT
    )
    return weights


def train_attention(
    documents: DataFrame,
    vocabulary_size: int,
    architecture: Architecture = Architecture(),
    shard_ids: int = SHARD_IDS,
    seed: int = SEED,
) -> AttentionModel:
    """Train on all rows of a materialized DataFrame with packed token ``ids`` and a random shuffle key, ``draw``.

    Empty input returns the model with its initial weights.
    """
    spark_context = documents.sparkSession.sparkContext
    prepare_workers(documents.sparkSession)
    partial_counts = documents.select("ids").mapInArrow(
        partial(_count_ids, vocabulary_size), "id bigint, count bigint"
    )
    total_counts = (
        partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[total_counts["id"].to_numpy()] = total_counts["count"].to_numpy()

    model = AttentionModel(counts, architecture, seed)
    n_shards = -(-int(counts.sum()) // shard_ids)
    sharded_docs = documents.select(
        "ids", "draw", pmod("draw", lit(n_shards)).cast("int").alias("shard")
    )
    start = 0
    while start < n_shards:
        stop = min(_GROWTH_FACTOR * start + 1, n_shards)
        round_docs = sharded_docs.where(
            col("shard").between(start, stop - 1)
        ).repartitionById(stop - start, "shard")
        model.weights = _train_and_average_weights(
            round_docs,
            spark_context.broadcast(model),
            _LATER_SCHEDULE if start else _INITIAL_SCHEDULE,
            seed,
        )
        start = stop
    return model


def attention_score(model: Broadcast, ids: Column) -> Column:
    """Return the log10 probability (``score``) and count (``n_subwords``) of packed ids using a broadcast model."""

    def score_batch(documents: pa.Array) -> pa.Array:
        offsets, flat_ids = from_binary_array(
            documents, _id_dtype(len(model.value.class_of))
        )
        log_probs = np.add.reduceat(
            model.value.log_probabilities(offsets, flat_ids), offsets[:-1]
        )
        return to_struct_array(
            score=log_probs / math.log(10), n_subwords=np.diff(offsets)
        )

    return map_slices(
        score_batch, "score double, n_subwords bigint", ids, _SCORING_BATCH_BYTES
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    vocabulary: Vocabulary,
    architecture: Architecture = Architecture(),
    shard_ids: int = SHARD_IDS,
    broadcast_slots: int = BROADCAST_SLOTS,
) -> DataFrame:
    """Train on all documents that aren't ``held_out``, then score the full ``text`` of every document.

    Each output row has ``doc_id``, ``held_out``, the word unigram model's ``n_tokens``, ``n_known``, ``train_tokens``
    and ``base_score``, and the attention model's ``score``, ``n_subwords`` and per-subword ``perplexity``. Scores are
    log10 probabilities of the text, including the end-of-text token.

    Null text is treated as empty and a null ``held_out`` as false. Rows with a duplicate or null ``doc_id`` are trained
    on and scored individually. Other columns are ignored, and empty input yields empty output.
    """
    rows = docs.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    unigram = fit_unigram(rows.where(~col("held_out")), broadcast_slots)
    unigram_lookup = unigram.first_look().alias("look")
    ids = subword_ids(vocabulary).alias("ids")
    encoded = rows.select("doc_id", "held_out", unigram_lookup, ids)
    encoded = materialize_as_parquet(
        encoded.withColumns(
            {"row": monotonically_increasing_id(), "draw": xxhash64("doc_id", "ids")}
        )
    )
    model = train_attention(
        encoded.where(~col("held_out")), vocabulary.size, architecture, shard_ids
    )
    model_score = attention_score(
        docs.sparkSession.sparkContext.broadcast(model), col("ids")
    )
    scores = encoded.select(
        "row", "doc_id", "held_out", model_score.alias("model")
    ).join(unigram.scores(encoded), "row")
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigram.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "model.score",
        "model.n_subwords",
        F.pow(10.0, -col("model.score") / col("model.n_subwords")).alias("perplexity"),
    )
