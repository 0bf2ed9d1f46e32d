"""Language identification that combines a document's text, declared HTML language and host.

posterior ~ P(text | language) * P(declared language | language) * P(language | host)

The text likelihood is naive Bayes on letter trigrams. The host prior sums the text posteriors of the host's other
documents and is smoothed hierarchically: host towards registered domain, domain towards public suffix, and suffix
towards the corpus distribution reweighted for the suffix's country. The likelihood dominates for long texts, while
the declared language and host prior dominate for short or ambiguous ones.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from tiercast.llm.addresses import (
    extract_doc_id,
    host_name,
    public_suffix,
    registered_domain,
)
from tiercast.llm.arrays import (
    to_list_array,
    to_struct_array,
    bounded_slices,
    from_binary_array,
)
from tiercast.llm.columns import (
    bind,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from tiercast.llm.joins import join_broadcast_or_salted, row_key
from tiercast.llm.text import map_slices, prepare_workers, normalize_text
from tiercast.session import materialize_as_parquet

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Selected country-code TLDs, keyed by the main languages of their web content.
COUNTRY_SUFFIXES = {
    "de": ("at", "ch", "de", "li"),
    "en": ("au", "ca", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("be", "ca", "ch", "fr", "lu", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("be", "nl"),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("by", "ru"),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "hk", "tw"),
}

_BUCKET_BITS = 16
# Probability mass reserved for names, loanwords and noise, so a language is only ruled out if most trigrams are unseen.
_UNSEEN_SHARE = 0.1
_SLICE_BYTES = 1 << 18
_LETTERS = bytes(
    code if code > 127 or chr(code).isalpha() else 0 for code in range(256)
).lower()


@dataclass(frozen=True)
class FusionConfig:
    """Weights for combining the sources of language evidence.

    ``declared_odds`` and ``suffix_odds`` multiply the odds of the declared language and of the country suffix's
    languages. ``smoothing`` is the weight of the parent level's prior, as a pseudo-count of documents.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 10.0
    smoothing: float = 5.0
    min_confidence: float = 0.8


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and trigram hash buckets. Each trigram is a letter byte and its neighbours in the word."""
    byte_offsets, data = from_binary_array(texts)
    letters = np.insert(
        np.frombuffer(data.tobytes().translate(_LETTERS), np.uint8), byte_offsets, 0
    )
    trigram_starts = np.flatnonzero(letters[1:] != 0)
    codes = letters.astype(np.uint32)
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]).take(trigram_starts)
    buckets = trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
    return np.searchsorted(
        trigram_starts, byte_offsets + np.arange(len(byte_offsets))
    ), buckets.astype(np.int64)


def _count_trigrams(
    languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(languages << _BUCKET_BITS, np.int64)
    for batch in batches:
        for row_slice in bounded_slices(
            from_binary_array(batch["text"])[0], _SLICE_BYTES
        ):
            offsets, buckets = _hash_trigrams(batch["text"][row_slice])
            np.add.at(
                counts,
                np.repeat(
                    batch["label"][row_slice].to_numpy() << _BUCKET_BITS,
                    np.diff(offsets),
                )
                + buckets,
                1,
            )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


@dataclass(frozen=True)
class TextModel:
    """Trigram log-probabilities per language. The last language is ``und``, which has a uniform distribution."""

    languages: tuple[str, ...]
    table: Broadcast

    def _score(self, texts: pa.Array) -> pa.StructArray:
        offsets, buckets = _hash_trigrams(texts)
        letter_counts = np.diff(offsets)
        log_prob_sums = np.zeros((len(texts), len(self.languages)))
        for language_idx, log_probs in enumerate(self.table.value):
            log_prob_sums[letter_counts > 0, language_idx] = np.add.reduceat(
                log_probs.take(buckets), offsets[:-1][letter_counts > 0], dtype=float
            )
        # Each letter appears in three trigrams, so divide by 3 to count it only once.
        log_likelihoods = to_list_array(
            np.arange(len(texts) + 1) * len(self.languages), log_prob_sums.ravel() / 3
        )
        return to_struct_array(letters=letter_counts, log_likelihoods=log_likelihoods)

    def evidence(self, text: Column | str = "text") -> Column:
        """Score the full text, returning its letter byte count (``letters``) and per-language ``log_likelihoods``."""
        return map_slices(
            self._score,
            "letters bigint, log_likelihoods array<double>",
            normalize_text(text),
            _SLICE_BYTES,
        )


def fit_text_model(docs_df: DataFrame, label_col: str = "lang") -> TextModel:
    """Fit a trigram model on the ``text`` of rows with a non-null ``label_col``.

    If there are no labelled rows, the model contains only ``und``.
    """
    spark = docs_df.sparkSession
    prepare_workers(spark)
    labelled_df = docs_df.where(col(label_col) != UNDETERMINED).select(
        col(label_col).alias("label"), normalize_text().alias("text")
    )
    languages = sorted(
        row.label
        for row in labelled_df.select("label").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} holds more than {MAX_LANGUAGES} languages")
    indexed_df = labelled_df.withColumn(
        "label", array_position(lit([*languages, UNDETERMINED]), col("label")) - 1
    )
    partial_counts_df = indexed_df.mapInArrow(
        partial(_count_trigrams, len(languages)), "cell bigint, count bigint"
    )
    sparse_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages) + 1, 1 << _BUCKET_BITS))
    counts.ravel()[sparse_counts["cell"].to_numpy()] = sparse_counts["count"].to_numpy()
    counts[-1] = 1
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probs = np.log(
        (1 - _UNSEEN_SHARE) * probs + _UNSEEN_SHARE / probs.shape[1]
    ).astype(np.float32)
    return TextModel(
        (*languages, UNDETERMINED), spark.sparkContext.broadcast(log_probs)
    )


def declared_language(html: Column) -> Column:
    """Extract the lowercase primary language subtag from the ``html`` tag's ``lang`` attribute, or null if absent."""
    language_code = regexp_extract(
        html, r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""", 1
    )
    return nullif(lower(language_code), lit(""))


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return bind(
            total, lambda divisor: transform(values, lambda value: value / divisor)
        )

    return bind(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return bind(
            array_max(values),
            lambda max_value: transform(values, lambda value: exp(value - max_value)),
        )

    return _normalize(bind(logits, exponentiate))


def _smooth_prior(
    group_votes: Column, member_votes: Column, prior: Column, smoothing: float
) -> Column:
    """Return a group's leave-one-out language distribution for one of its members, smoothed towards ``prior``."""
    other_votes = zip_with(
        group_votes,
        member_votes,
        lambda total, member: greatest(total - member, lit(0.0)),
    )
    return _normalize(
        zip_with(other_votes, prior, lambda count, prob: count + smoothing * prob)
    )


def _compute_host_priors(
    votes_df: DataFrame, languages: Sequence[str], config: FusionConfig
) -> DataFrame:
    """Compute each ``host``'s summed document votes (``host_votes``) and its parent levels' prior (``inherited``)."""

    def sum_elementwise(column: str) -> Column:
        return array(*[F.sum(col(column)[i]) for i in range(len(languages))])

    hosts_df = materialize_as_parquet(
        votes_df.groupBy("host").agg(sum_elementwise("votes").alias("host_votes"))
    )
    hosts_df = hosts_df.withColumn("domain", registered_domain(col("host")))
    domains_df = materialize_as_parquet(
        hosts_df.groupBy("domain").agg(
            sum_elementwise("host_votes").alias("domain_votes")
        )
    )
    domains_df = domains_df.withColumn("suffix", public_suffix(col("domain")))
    suffixes_df = materialize_as_parquet(
        domains_df.groupBy("suffix").agg(
            sum_elementwise("domain_votes").alias("suffix_votes")
        )
    )
    tld = substring_index("suffix", ".", -1)
    weighted_votes = [
        when(
            tld.isin(*COUNTRY_SUFFIXES.get(language, ())), config.suffix_odds
        ).otherwise(1)
        * ((votes or 0) + 1)
        for language, votes in zip(
            languages, suffixes_df.agg(sum_elementwise("suffix_votes")).first()[0]
        )
    ]
    domain_prior = _smooth_prior(
        col("suffix_votes"),
        col("domain_votes"),
        _normalize(array(*weighted_votes)),
        config.smoothing,
    )
    domains_df = join_broadcast_or_salted(domains_df, suffixes_df, "suffix")
    domains_df = materialize_as_parquet(
        domains_df.select("domain", "domain_votes", domain_prior.alias("prior"))
    )
    host_prior = _smooth_prior(
        col("domain_votes"), col("host_votes"), col("prior"), config.smoothing
    )
    return materialize_as_parquet(
        join_broadcast_or_salted(hosts_df, domains_df, "domain").select(
            "host", "host_votes", host_prior.alias("inherited")
        )
    )


def fuse_evidence(
    df: DataFrame, languages: Sequence[str], config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Add ``language``, its posterior ``confidence``, ``text_language`` (the text-only prediction) and ``accepted``.

    ``df`` needs ``evidence`` from a ``TextModel``, a ``host`` name and a ``declared`` language, and is scanned twice.
    Null hosts are grouped as a single host, and a null or unknown declared language is ignored. Text that has no
    letters or matches no known language is labelled ``und``. Rows that are ``und`` or below the minimum confidence are
    never accepted. Ties resolve to the first language. Duplicate rows are kept and each contributes to the priors.
    Existing columns with the same names as the new ones are overwritten.
    """
    has_letters = col("evidence.letters") > 0
    log_likelihoods = col("evidence.log_likelihoods")
    votes = when(has_letters, _softmax(log_likelihoods)).otherwise(
        array_repeat(lit(0.0), len(languages))
    )
    host = coalesce("host", lit(""))
    votes_df = pack_passthrough_columns(
        df, evidence=col("evidence"), votes=votes, host=host, declared=col("declared")
    )
    joined_df = join_broadcast_or_salted(
        votes_df, _compute_host_priors(votes_df, languages, config), "host"
    )

    language_codes = lit(list(languages))
    prior = _smooth_prior(
        col("host_votes"), col("votes"), col("inherited"), config.smoothing
    )
    declared_log_odds = math.log(config.declared_odds)
    context_logits = zip_with(
        prior,
        language_codes,
        lambda prob, code: log(prob)
        + when(code == col("declared"), declared_log_odds).otherwise(0.0),
    )
    joined_df = joined_df.withColumn(
        "posterior",
        _softmax(zip_with(context_logits, log_likelihoods, lambda a, b: a + b)),
    )

    def predict_language(probs_col: str) -> Column:
        top_language = element_at(
            language_codes, array_position(probs_col, array_max(probs_col)).cast("int")
        )
        return when(has_letters, top_language).otherwise(UNDETERMINED)

    confidence = when(has_letters, array_max("posterior")).otherwise(0.0)
    prediction_cols = {
        "language": predict_language("posterior"),
        "confidence": confidence,
        "text_language": predict_language("votes"),
    }
    is_accepted = (col("language") != UNDETERMINED) & (
        col("confidence") >= config.min_confidence
    )
    return unpack_passthrough_columns(
        joined_df.withColumns(prediction_cols).withColumn("accepted", is_accepted),
        *prediction_cols,
        "accepted",
    )


def identify_languages(
    docs_df: DataFrame,
    pages_df: DataFrame,
    model: TextModel,
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Identify the language of each document.

    Returns one row per document with ``doc_id``, the ``fuse_evidence`` columns, ``host``, ``declared`` and the ``row``
    key. The host and declared language come from the document's first page in ``pages_df`` by ``page_id``. If there is
    no matching page, the host falls back to ``source``. Each text is read once, in full, and null text is treated as
    empty. Other columns are ignored. Empty input produces no rows.
    """
    url = col("url")
    page = struct(
        "page_id",
        host_name(url).alias("host"),
        declared_language(col("html")).alias("declared"),
    )
    doc_pages_df = pages_df.select(
        extract_doc_id(url).alias("doc_id"), page.alias("page")
    ).where(isnotnull("doc_id"))
    first_pages_df = materialize_as_parquet(
        doc_pages_df.groupBy("doc_id").agg(F.min("page").alias("page"))
    )
    scored_df = materialize_as_parquet(
        docs_df.select(
            "doc_id",
            "source",
            row_key().alias("row"),
            model.evidence().alias("evidence"),
        )
    )
    enriched_df = join_broadcast_or_salted(scored_df, first_pages_df, "doc_id", "left")
    enriched_df = enriched_df.withColumns(
        {"host": coalesce("page.host", "source"), "declared": col("page.declared")}
    )
    fused_df = fuse_evidence(
        materialize_as_parquet(enriched_df.drop("page", "source")),
        model.languages,
        config,
    )
    return fused_df.select(
        "doc_id",
        "language",
        "confidence",
        "text_language",
        "accepted",
        "host",
        "declared",
        "row",
    )
