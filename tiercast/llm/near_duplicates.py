"""Find near-duplicate documents with circulant MinHash, LSH, exact Jaccard verification and connected components.

Any two documents in a bucket are grouped if their full shingle sets meet the similarity threshold, without expanding
each bucket into all its pairs:

1. Collapse documents with identical shingle sets into one node.
2. Verify each node against the most central node in its buckets. This connects a cluster of near-identical documents
   of any size with one comparison per member.
3. Prune oversized buckets by dropping members with too many unique shingles to match any other component, such as
   texts that only share a long passage.
4. In buckets that still span multiple components, compare members outside the largest component with the others in
   tiles of bounded size. A parity bitmap filters out most of these pairs with no false negatives. Verify each node's
   top candidates, and repeat with a higher candidate limit until no candidates remain unchecked.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    first,
    get,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tiercast.llm.columns import pack_passthrough_columns, unpack_passthrough_columns
from tiercast.llm.joins import (
    join_broadcast_or_salted,
    join_salted,
    row_key,
    anti_join_on_row_key,
)
from tiercast.llm.minhash import PARITY_WORDS, CirculantMinHash
from tiercast.operators.components import connected_components
from tiercast.session import get_shuffle_partitions, materialize_as_parquet

SIMILARITY = 0.8
TILE_SIZE = 256

_CANDIDATE_GROWTH_FACTOR = 8


def _similarity_margin(
    diff_size: Column, total_size: Column, similarity: float
) -> Column:
    """Return an integer margin that is negative when Jaccard similarity is below ``similarity``.

    ``diff_size`` is the size of the symmetric difference and ``total_size`` is the sum of the set sizes. The margin is
    additive across sets.
    """
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    return total_size * (threshold.denominator - threshold.numerator) - diff_size * (
        threshold.denominator + threshold.numerator
    )


def _is_similar(diff_size: Column, total_size: Column, similarity: float) -> Column:
    return _similarity_margin(diff_size, total_size, similarity) >= 0


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket's member ``count`` for buckets with more than one member."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize_as_parquet(
        members.groupBy("bucket").count().where(col("count") > 1)
    )
    return materialize_as_parquet(
        join_broadcast_or_salted(
            members, shared_buckets, "bucket", sizes=shared_buckets
        )
    )


def _compute_candidate_shingle_sets(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, minhash: CirculantMinHash
) -> DataFrame:
    """Recompute and materialize shingle sets only for nodes that share a bucket with another node."""
    candidates = materialize_as_parquet(
        nodes.select("node", "row", "count").join(
            members.select("node").distinct(), "node"
        )
    )
    texts = join_broadcast_or_salted(
        docs.select(row_key().alias("row"), "text"),
        candidates.drop("count"),
        "row",
        sizes=candidates,
    )
    shingle_sets = (
        texts.dropDuplicates(["node"])
        .select("node", minhash.full_set().alias("set"))
        .select("node", "set.*")
    )
    return materialize_as_parquet(
        shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    )


def _generate_hub_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with the most central node in its buckets. Centrality is the sum of a node's bucket sizes."""
    with_centrality = members.withColumn(
        "centrality", F.sum("count").over(Window.partitionBy("node"))
    )
    hubs = materialize_as_parquet(
        with_centrality.groupBy("bucket").agg(
            F.max(struct("centrality", "node")).alias("hub")
        )
    )
    best_hubs = (
        join_broadcast_or_salted(members.drop("count"), hubs, "bucket")
        .groupBy("node")
        .agg(F.max("hub").alias("hub"))
    )
    pairs = best_hubs.select(col("node").alias("left"), col("hub.node").alias("right"))
    return materialize_as_parquet(pairs.where(col("left") != col("right")))


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: float
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity is at least ``similarity``."""
    paired_nodes = materialize_as_parquet(
        pairs.select(explode(array("left", "right")).alias("node")).distinct()
    )
    shingle_sets = join_broadcast_or_salted(
        shingle_sets.select("node", "shingles"), paired_nodes, "node"
    )
    rows = pairs.select("left", "right")
    for side in ("left", "right"):
        rows = join_salted(
            rows,
            shingle_sets.toDF(side, f"{side}_set"),
            side,
            sizes=pairs.groupBy(side).count(),
        )
    total_size = F.size("left_set").cast("long") + F.size("right_set")
    diff_size = total_size - 2 * F.size(array_intersect("left_set", "right_set"))
    pair_stats = materialize_as_parquet(
        rows.select(
            "left", "right", total_size.alias("sizes"), diff_size.alias("differing")
        )
    )
    return pair_stats.where(
        _is_similar(col("differing"), col("sizes"), similarity)
    ).select("left", "right")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the ``largest`` component and the member count ``outside`` it."""
    members = materialize_as_parquet(
        _with_component(members.select("bucket", "node"), components)
    )
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("count"),
        max_by("component", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("outside"),
    )
    buckets = materialize_as_parquet(buckets.where(col("outside") > 0))
    return materialize_as_parquet(
        join_broadcast_or_salted(members, buckets, "bucket", sizes=buckets)
    )


def _prune_unmatchable_nodes(
    members: DataFrame, shingle_sets: DataFrame, similarity: float, is_oversized: Column
) -> DataFrame:
    """Remove nodes from oversized buckets if they provably can't match any member of another component.

    A shingle unique to one component is in the symmetric difference of every cross-component pair that contains it.
    A node is therefore pruned if it misses the threshold even against just its own shared shingles, or against the
    member with the largest similarity margin (``slack``).
    """
    oversized_members = members.where(is_oversized).select("bucket", "node")
    nodes = (
        members.where(is_oversized)
        .select("node", "component")
        .distinct()
        .join(shingle_sets, "node")
    )
    shingles = nodes.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("count"), F.min("component") < F.max("component")
    )
    shared_shingles = materialize_as_parquet(
        shingle_stats.toDF("shingle", "count", "shared").where("shared")
    )
    overlaps = (
        join_broadcast_or_salted(
            shingles,
            shared_shingles.select("shingle"),
            "shingle",
            sizes=shared_shingles,
        )
        .groupBy("node", "size")
        .count()
    )
    size = col("size")
    n_unshared = col("size") - col("count")
    candidates = overlaps.where(
        _is_similar(n_unshared, size + col("count"), similarity)
    )
    oversized_members = materialize_as_parquet(
        oversized_members.join(
            candidates.select(
                "node", _similarity_margin(n_unshared, size, similarity).alias("slack")
            ),
            "node",
        )
    )
    max_margins = materialize_as_parquet(
        oversized_members.groupBy("bucket").agg(F.max("slack").alias("most"))
    )
    matchable_members = join_broadcast_or_salted(
        oversized_members, max_margins, "bucket"
    ).where(col("slack") + col("most") >= 0)
    return (
        members.where(~is_oversized)
        .select("bucket", "node")
        .union(matchable_members.select("bucket", "node"))
    )


def _generate_candidate_pairs(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: float,
    max_candidates: int,
    tile: int,
) -> DataFrame:
    """Pair nodes in unresolved buckets with their nearest neighbors in other components that pass the bitmap filter.

    Returns at most ``max_candidates`` pairs per node. ``place`` is the candidate's rank, which lets the caller detect
    whether any node reached the limit and may have more candidates.
    """
    # Use flat, non-nullable columns so the bitmap comparison compiles to a method small enough for the JIT.
    parity_cols = {
        f"parity_{i}": coalesce(get("parity", i), lit(0)) for i in range(PARITY_WORDS)
    }
    members = members.join(
        shingle_sets.withColumns(parity_cols).select("node", "size", *parity_cols),
        "node",
    )
    n_partitions = get_shuffle_partitions(members.sparkSession)

    def partition_by_tile(
        rows: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        hashed_block = pmod(xxhash64("node"), ceil(col(hashed_axis) / tile))
        all_blocks = explode(sequence(lit(0), ceil(col(replicated_axis) / tile) - 1))
        rows = rows.withColumn(f"{hashed_axis}_block", hashed_block).withColumn(
            f"{replicated_axis}_block", all_blocks
        )
        return rows.repartition(n_partitions, *tile_key)

    tile_key = ["bucket", "outside_block", "count_block"]
    minority_members = partition_by_tile(
        members.where(col("component") != col("largest")), "outside", "count"
    ).alias("a")
    joined = minority_members.join(
        partition_by_tile(members, "count", "outside").alias("b").hint("merge"),
        tile_key,
    )
    is_canonical_pair = (col("b.component") == col("b.largest")) | (
        col("a.component") < col("b.component")
    )
    hamming_distance = sum(
        bit_count(col(f"a.{name}").bitwiseXOR(col(f"b.{name}"))) for name in parity_cols
    ).cast("long")
    total_size = col("a.size") + col("b.size")
    passes_size_filter = _is_similar(
        F.abs(col("a.size") - col("b.size")), total_size, similarity
    )
    candidates = joined.where(
        is_canonical_pair
        & passes_size_filter
        & _is_similar(hamming_distance, total_size, similarity)
    )
    pairs = candidates.select(
        col("a.node").alias("left"),
        col("b.node").alias("right"),
        hamming_distance.alias("flipped"),
    )
    rank = row_number().over(
        Window.partitionBy("left").orderBy("flipped", xxhash64("left", "right"))
    )
    return materialize_as_parquet(
        pairs.distinct().withColumn("place", rank).where(col("place") <= max_candidates)
    )


def _find_connected_components(
    members: DataFrame, shingle_sets: DataFrame, similarity: float, tile: int
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with at least one verified edge."""

    def compute_components(edges: DataFrame) -> DataFrame:
        return connected_components(
            edges.select(lit(0).alias("space"), "left", "right")
        ).drop("space")

    verified_edges = _verify_pairs(
        _generate_hub_pairs(members), shingle_sets, similarity
    )
    components = compute_components(verified_edges)
    is_oversized = col("outside") > tile
    for iteration in count(1):
        members = _find_unresolved_buckets(members, components)
        if not members.where(is_oversized).isEmpty():
            members = _find_unresolved_buckets(
                _prune_unmatchable_nodes(
                    members, shingle_sets, similarity, is_oversized
                ),
                components,
            )
        max_candidates = _CANDIDATE_GROWTH_FACTOR**iteration
        pairs = _generate_candidate_pairs(
            members, shingle_sets, similarity, max_candidates, tile
        )
        max_rank = pairs.agg(F.max("place")).first()[0] or 0
        if max_rank:
            verified_edges = verified_edges.union(
                _verify_pairs(pairs, shingle_sets, similarity)
            )
            components = compute_components(verified_edges)
        if max_rank < max_candidates:
            return components


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    minhash: CirculantMinHash | None = None,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Group documents whose full-text shingle sets have a Jaccard similarity of at least ``similarity``.

    Text is split on whitespace, with A-Z lowercased. Each output row has ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` in its connected component), ``kept`` (whether ``doc_id`` equals ``component_id``), and the
    row keys of the document (``row``) and its group's representative (``leader``). The false negative rate for a pair
    at the threshold is about one in a million, and there are no false positive edges.

    A text shorter than the shingle size yields one shingle. Texts that are null or have no words never match. Rows with
    the same ``doc_id`` are treated as separate documents, and null ids sort last. Other columns are ignored, and empty
    input yields empty output.
    """
    minhash = minhash or CirculantMinHash.for_similarity(similarity)
    sketches = docs.select(
        row_key().alias("row"), minhash.sketch().alias("sketch")
    ).select("row", "sketch.*")
    sketches = materialize_as_parquet(
        sketches.withColumn("node", monotonically_increasing_id())
    )
    by_digest = sketches.where(col("n_shingles") > 0).groupBy("digest")
    representative_aggs = (
        F.min("node").alias("node"),
        F.min("row").alias("row"),
        first("buckets").alias("buckets"),
    )
    nodes = materialize_as_parquet(
        by_digest.agg(*representative_aggs, F.count("*").alias("count"))
    )

    members = _find_shared_buckets(nodes)
    components = _find_connected_components(
        members,
        _compute_candidate_shingle_sets(docs, nodes, members, minhash),
        similarity,
        tile,
    )
    grouped = nodes.drop("buckets").join(components, "node", "left")
    grouped = grouped.where(isnotnull("component") | (col("count") > 1))
    grouped = materialize_as_parquet(
        grouped.select(
            "digest", "row", coalesce("component", "node").alias("component")
        )
    )
    representatives = materialize_as_parquet(
        grouped.groupBy("component").agg(F.min("row").alias("leader"))
    )
    representatives = materialize_as_parquet(
        join_broadcast_or_salted(grouped, representatives, "component").select(
            "digest", "leader"
        )
    )

    rows = join_broadcast_or_salted(
        sketches.select("row", "n_shingles", "digest"),
        representatives,
        "digest",
        "left",
    )
    return rows.withColumn("leader", coalesce("leader", "row")).select(
        "row.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        col("row.doc_id").eqNullSafe(col("leader.doc_id")).alias("kept"),
        "row",
        "leader",
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from ``find_near_duplicate_groups``, with all columns.

    Exact duplicates of that row are also dropped. Rows with no words are always retained.
    """
    groups = (
        find_near_duplicate_groups(docs, similarity)
        .where(col("n_shingles") > 0)
        .groupBy("row", "leader")
        .count()
    )
    duplicate_keys = materialize_as_parquet(
        groups.where((col("row") != col("leader")) | (col("count") > 1))
    )
    deduplicated = anti_join_on_row_key(docs, duplicate_keys)
    repeated_representatives = duplicate_keys.where(col("row") == col("leader"))
    if repeated_representatives.isEmpty():
        return deduplicated
    representative_rows = join_broadcast_or_salted(
        pack_passthrough_columns(docs, row=row_key()),
        repeated_representatives.select("row"),
        "row",
        sizes=repeated_representatives,
    )
    return deduplicated.union(
        unpack_passthrough_columns(representative_rows.dropDuplicates(["row"]))
    )
