"""Exact clustering of documents by the Jaccard similarity of their word shingle sets.

1. Filter out documents with too many unique shingles to match any other document.
2. Deduplicate identical sets.
3. Sort each set's shingles by frequency and generate signatures from its extended prefix: single
   shingles if they are rare, and combinations of two or three if they are frequent.
4. Verify sets that share a signature in tiles (groups of bounded size). Each tile emits only
   enough edges to connect its matches.
5. Compute connected components from the edges.

Step 4 never enumerates all pairs of a large cluster. Each set is first compared, in its home tile,
with its pivot (the most typical set it shares a signature with) and some other sets with the same
pivot. Only sets still disconnected from others that share a signature go on to probe those sets'
tiles, so no connection is missed.

When counting links, each set probes every tile that may contain a match, whether already
connected or not, and each tile emits one sum per probe.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from basketlens.frames import union_all
from basketlens.llm.batches import as_bytes, sliced_udf, with_struct_fields
from basketlens.llm.shingle_sets import (
    find_component_roots,
    prefix_signatures,
    shingle_set,
    similarity_matrix,
)
from basketlens.llm.steps import (
    broadcast_ids_if_small,
    checkpoint_and_free_shuffles,
    checkpoint_final_result,
)
from basketlens.operators.components import connected_components
from basketlens.operators.joins import splittable_join

TOKENS_TYPE = pa.list_(pa.int64())
SIGNATURE_TYPE = pa.struct([("signature", pa.int64()), ("largest_partner", pa.int64())])

# Approximate limits on the tokens and sets per block; whichever is reached first applies.
BLOCK_TOKENS = 1 << 19
BLOCK_SETS = 128

# When a pivot's sets span several tiles, this many are replicated to every tile to connect them.
NUM_ANCHORS = 3


def similarity_components(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the minimum id in its component).

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity
    greater than or equal to ``min_percent``. Words are split on ASCII whitespace, A to Z are
    lowercased, and shingles are compared by 64-bit hash. Texts are never truncated.

    A text shorter than ``width`` words forms a single shingle; a null or wordless text has no
    shingles and no links. Rows that share an id are all returned, in one component. A row with a
    null id has no links and a null component. Other columns are ignored, and empty input gives
    empty output. Only the result stays stored; intermediate sets, signatures and tiles are removed.

    ``count_links`` adds ``n_links``, the exact number of other rows linked to each row. Identical
    sets are compared once, but the cost is quadratic in the number of distinct sets per cluster.
    """
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "expected a width of at least 1 and a percentage from 1 to 100"
        )
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    pipeline = partial(_compute_components, texts, width, min_percent, count_links)
    components = checkpoint_final_result(
        docs.sparkSession, pipeline, "similarity-components"
    )
    return components.withColumnRenamed("id", id_col)


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each component from ``similarity_components``.

    All columns are preserved. Rows with a null id or no words have no links and are kept. Rows
    with the same id and text are deduplicated.
    """
    components = similarity_components(docs, width, min_percent, id_col, text_col)
    is_duplicate = (col("component_id") != col(id_col)).alias("is_copy")
    id_counts = components.dropna().groupBy(id_col, is_duplicate).count()
    duplicate_ids = checkpoint_and_free_shuffles(
        id_counts.filter(col("is_copy") | (col("count") > 1)), "duplicate-ids"
    )
    unique_docs = docs.join(
        broadcast_ids_if_small(duplicate_ids.select(id_col)), id_col, "left_anti"
    )
    repeated_id_docs = docs.join(
        broadcast_ids_if_small(duplicate_ids.filter("NOT is_copy").select(id_col)),
        id_col,
        "left_semi",
    )
    deduplicated = unique_docs.unionByName(
        repeated_id_docs.dropDuplicates([id_col, text_col])
    )
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def _compute_components(
    texts: DataFrame, width: int, percent: int, count_links: bool
) -> DataFrame:
    """Run the five steps in the module docstring on rows of ``id`` and ``text``."""
    prefiltered = checkpoint_and_free_shuffles(
        _prefilter_singletons(texts, width, percent), "screened-documents"
    )
    candidate_ids = broadcast_ids_if_small(
        prefiltered.filter(col("size").isNull()).select("id")
    )
    candidates = texts.join(candidate_ids, "id", "left_semi").union(
        texts.filter(col("id").isNull())
    )
    shingled = checkpoint_and_free_shuffles(
        _build_shingle_sets(candidates, width), "shingle-sets"
    )

    linkable = shingled.filter(col("id").isNotNull() & (col("size") > 0))
    representatives = linkable.groupBy("digest").agg(
        F.min(struct("id", "set_id")).alias("first")
    )
    representatives = checkpoint_and_free_shuffles(representatives, "distinct-sets")
    duplicate_edges = splittable_join(linkable, representatives, "digest").select(
        "id", col("first.id").alias("to")
    )
    duplicate_edges = checkpoint_and_free_shuffles(duplicate_edges, "equal-sets")
    sets = shingled.join(
        broadcast_ids_if_small(representatives.select("first.set_id")),
        "set_id",
        "left_semi",
    )

    shared_postings, members = _assign_home_tiles(sets, percent)
    edges = union_all(
        [duplicate_edges, _build_edges(shared_postings, members, sets, percent)]
    )
    edges = edges.filter(col("id") != col("to"))
    components = connected_components(
        checkpoint_and_free_shuffles(edges, "links")
    ).withColumnRenamed("node", "id")
    component_id = coalesce("component", "id").alias("component_id")
    columns = [col("size").alias("n_shingles"), component_id]
    candidate_stats = shingled.select("id", "size")
    if count_links:
        similar_counts = _count_similar(
            shared_postings, members, linkable, sets, percent
        )
        candidate_stats = splittable_join(shingled, similar_counts, "digest").select(
            "id", "size", "similar"
        )
        link_count = when(col("id").isNotNull(), col("similar") - 1)
        columns.append(coalesce(link_count, lit(0)).alias("n_links"))
    doc_stats = prefiltered.dropna(subset="size").unionByName(
        candidate_stats, allowMissingColumns=True
    )
    return splittable_join(doc_stats, components, "id").select("id", *columns)


def _prefilter_singletons(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return one row per ``id``, with the set ``size`` populated only for guaranteed singletons.

    A document cannot match if more of its shingles are unique to it than the threshold allows.
    Counting those within a fixed hash range gives a lower bound, which rules out most documents at
    a fraction of the shuffle cost; the rest proceed to the similarity join.
    """
    max_hash = min(2**63 - 1, -(2**63) + 2**64 * 2 * (101 - percent) // 100)

    def sample_tokens(tokens: np.ndarray) -> tuple:
        return len(tokens), tokens[tokens <= max_hash]

    token_sample = _map_shingle_sets(
        sample_tokens, width, size=pa.int64(), tokens=TOKENS_TYPE
    )
    singletons = (
        with_struct_fields(texts, token_sample)
        .select("id", "size", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            count("*").alias("holders"),
            F.min("id").alias("id"),
            F.min("size").alias("size"),
        )
        .filter(col("holders") == 1)
        .groupBy("id", "size")
        .agg(count("*").alias("own"))
        .filter(100 * (col("size") - col("own")) < percent * col("size"))
    )
    id_counts = texts.groupBy("id").count().join(singletons, "id", "left")
    return id_counts.select("id", when(col("count") == 1, col("size")).alias("size"))


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each row's ``id``, ``size``, ``digest``, ``tokens`` and ``set_id``.

    ``set_id`` is nondeterministic until the result is checkpointed.
    """

    def describe_set(tokens: np.ndarray) -> tuple:
        return len(tokens), xxh3_128_digest(tokens.tobytes()), tokens

    set_struct = _map_shingle_sets(
        describe_set, width, size=pa.int64(), digest=pa.binary(), tokens=TOKENS_TYPE
    )
    sets = with_struct_fields(texts, set_struct).drop("text")
    return sets.withColumn("set_id", monotonically_increasing_id())


def _map_shingle_sets(
    func: Callable[[np.ndarray], tuple], width: int, **fields: pa.DataType
) -> Column:
    """Apply ``func`` to the shingle set of each ``text``, returning a struct column of ``fields``."""
    return_type = pa.struct(fields)

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [func(shingle_set(text, width)) for text in as_bytes(texts)], return_type
        )

    return sliced_udf(lambda: map_batch, return_type)("text")


def _assign_home_tiles(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Return the postings of shared signatures, and one home ``tile`` for each set that has any."""
    postings = checkpoint_and_free_shuffles(
        _explode_signatures(sets, percent), "signatures"
    )
    pivots = postings.groupBy("signature").agg(
        F.min(struct("novelty", "set_id", "size")).alias("pivot"),
        count("*").alias("holders"),
    )
    shared_postings = splittable_join(
        postings, pivots.filter("holders > 1"), "signature", how="inner"
    )
    shared_postings = checkpoint_and_free_shuffles(shared_postings, "shared-signatures")

    sizes = col("size"), col("pivot.size")
    passes_size_filter = 100 * least(*sizes) >= percent * greatest(*sizes)
    pivot_id = coalesce(
        F.min(when(passes_size_filter, col("pivot")))["set_id"], "set_id"
    )
    pivot_assignments = shared_postings.groupBy("set_id", "size", "novelty").agg(
        pivot_id.alias("host")
    )
    return shared_postings, _seat(pivot_assignments)


def _build_edges(
    shared_postings: DataFrame, members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return (``id``, ``to``) edges with the same connectivity as the full similarity graph."""
    home_matches = checkpoint_and_free_shuffles(
        _verify_candidates(members, _select_anchors(members), sets, percent),
        "home-tiles",
    )

    labelled = checkpoint_and_free_shuffles(_label(home_matches), "set-labels")
    probes = _seat(
        _find_candidate_tiles(shared_postings.drop("novelty").join(labelled, "set_id"))
    )
    targets = splittable_join(
        probes.select("tile", "host").distinct(),
        labelled.withColumnRenamed("tile", "host"),
        "host",
    )
    return home_matches.unionByName(
        _verify_candidates(targets, probes, sets, percent)
    ).select("id", "to")


def _count_similar(
    shared_postings: DataFrame,
    members: DataFrame,
    docs: DataFrame,
    sets: DataFrame,
    percent: int,
) -> DataFrame:
    """Count the rows of ``docs`` that are ``similar`` to each ``digest``, including its own rows.

    Each set has one home tile and probes any tile at most once, so no match is double-counted.
    """
    tile_index = shared_postings.join(
        members.select("set_id", col("tile").alias("host")), "set_id"
    )
    tile_index = tile_index.groupBy("signature", "host").agg(
        F.min("size").alias("host_size"), F.max("largest_partner").alias("host_partner")
    )
    probes = _seat(
        splittable_join(shared_postings, tile_index, "signature", how="inner")
        .filter("host_size <= largest_partner AND size <= host_partner")
        .select("set_id", "size", "host")
        .distinct()
    )
    home_tiles = members.select(col("tile").alias("host"), "set_id")
    targets = splittable_join(
        probes.select("tile", "host").distinct(), home_tiles, "host"
    )
    assignments = union_all(
        side.select("tile", "set_id", lit(side is targets).alias("resident"))
        for side in (targets, probes)
    )
    digest_counts = checkpoint_and_free_shuffles(
        docs.groupBy("digest").agg(count("*").alias("copies")), "set-copies"
    )
    candidate_sets = sets.join(
        broadcast_ids_if_small(members.select("set_id")), "set_id", "left_semi"
    )
    weighted_sets = candidate_sets.select("set_id", "digest", "tokens").join(
        digest_counts, "digest"
    )
    tiled_sets = splittable_join(
        checkpoint_and_free_shuffles(assignments, "tile-members"),
        weighted_sets,
        "set_id",
        how="inner",
    )

    def count_matches(tile: pa.Table) -> pa.Table:
        tokens = tile["tokens"].combine_chunks()
        ids = tile["set_id"].to_numpy()
        sizes = tokens.value_lengths().to_numpy()
        is_member = tile["resident"].to_numpy()
        is_match = similarity_matrix(tokens.flatten().to_numpy(), sizes, percent) & (
            ids[:, None] != ids
        )
        match_counts = is_match @ (tile["copies"].to_numpy() * is_member)
        return pa.table({"digest": tile["digest"], "copies": match_counts}).filter(
            ~is_member
        )

    near_duplicate_counts = tiled_sets.groupBy("tile").applyInArrow(
        count_matches, digest_counts.schema
    )
    return (
        digest_counts.union(near_duplicate_counts)
        .groupBy("digest")
        .agg(F.sum("copies").alias("similar"))
    )


def _explode_signatures(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per set and signature. Lower ``novelty`` means a set has more common shingles."""
    set_tokens = sets.select("set_id", "size", explode("tokens").alias("token"))
    token_counts = (
        set_tokens.groupBy("token")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    candidate_sets = (
        splittable_join(
            set_tokens,
            checkpoint_and_free_shuffles(token_counts, "shared-shingles"),
            "token",
            how="inner",
        )
        .groupBy("set_id", "size")
        .agg(collect_list(struct("token", "frequency")).alias("shared"))
        .filter(100 * F.size("shared").cast("long") >= percent * col("size"))
    )
    return_type = pa.struct(
        {"novelty": pa.float64(), "signatures": pa.list_(SIGNATURE_TYPE)}
    )

    def compute_signatures(size: int, shared_tokens: pa.ListScalar) -> tuple:
        tokens, frequencies = (
            field.to_numpy() for field in shared_tokens.values.flatten()
        )
        order = np.lexsort((tokens, frequencies))
        signatures = prefix_signatures(
            size, tokens[order].tolist(), frequencies[order].tolist(), percent
        )
        novelty = (size - len(tokens) + (1 / frequencies[order]).sum()) / size
        return novelty, list(signatures.items())

    def map_batch(batch: pa.StructArray) -> pa.Array:
        sizes, shared_tokens = batch.flatten()
        return pa.array(
            list(map(compute_signatures, sizes.to_pylist(), shared_tokens)), return_type
        )

    with_signatures = with_struct_fields(
        candidate_sets,
        sliced_udf(lambda: map_batch, return_type)(struct("size", "shared")),
    )
    return with_signatures.select("set_id", "size", "novelty", inline("signatures"))


def _select_anchors(members: DataFrame) -> DataFrame:
    """Select each home tile's probes: its pivot, plus sampled sets if the pivot has several tiles."""
    sampled_ids = array(
        *(
            min_by("set_id", xxhash64("set_id", lit(seed)))
            for seed in range(NUM_ANCHORS)
        )
    )
    multi_tile_samples = (
        members.filter("blocks > 1").groupBy("host").agg(sampled_ids.alias("drawn"))
    )
    tiles = splittable_join(
        members.select("tile", "host").distinct(), multi_tile_samples, "host"
    )
    anchors = array_append(coalesce("drawn", array()), col("host"))
    probes = tiles.select("tile", explode(anchors).alias("set_id"))
    return splittable_join(probes, members.select("set_id", "novelty"), "set_id")


def _label(home_matches: DataFrame) -> DataFrame:
    """Return each set's home ``tile`` and a ``label`` shared only by connected sets.

    Labels sort largest cluster first. Each leader is resolved to its own best leader across tiles,
    which merges clusters from tiles with the same pivot.
    """
    leader_roots = (
        home_matches.groupBy("set_id")
        .agg(F.min("leader")["set_id"])
        .toDF("leader", "root")
    )
    members = home_matches.filter("resident").withColumn("leader", col("leader.set_id"))
    with_roots = splittable_join(members, leader_roots, "leader")
    labels = with_roots.groupBy("root").agg(struct(-count("*"), "root").alias("label"))
    return splittable_join(with_roots, labels, "root").select(
        "set_id", "novelty", "tile", "label"
    )


def _find_candidate_tiles(postings: DataFrame) -> DataFrame:
    """Pair each set with every other tile (``host``) that may contain a match not yet connected.

    Sets with the same label are already connected; otherwise the greater label probes the lesser.
    Sets with a signature's minimum label are filtered out before the join, which removes nearly
    all rows in a cluster of near-duplicates.
    """
    tile_index = postings.groupBy("signature", col("tile").alias("host")).agg(
        F.min("label").alias("host_label"),
        F.min("size").alias("host_size"),
        F.max("largest_partner").alias("host_partner"),
    )
    min_labels = postings.groupBy("signature").agg(F.min("label").alias("least_label"))
    probe_postings = splittable_join(
        postings, min_labels, "signature", how="inner"
    ).filter("label > least_label")
    return (
        splittable_join(probe_postings, tile_index, "signature", how="inner")
        .filter((col("host") != col("tile")) & (col("host_label") < col("label")))
        .filter(col("host_size") <= col("largest_partner"))
        .filter(col("size") <= col("host_partner"))
        .select("set_id", "size", "novelty", "host")
        .distinct()
    )


def _seat(callers: DataFrame) -> DataFrame:
    """Add a ``tile`` key by salting ``host``, splitting its sets into blocks of bounded weight."""
    callers = checkpoint_and_free_shuffles(callers, "tile-callers")
    weight = F.sum(greatest("size", lit(BLOCK_TOKENS // BLOCK_SETS)))
    block_counts = callers.groupBy("host").agg(
        ceil(weight / BLOCK_TOKENS).alias("blocks")
    )
    tile = xxhash64("host", pmod(xxhash64("set_id"), "blocks"))
    return checkpoint_and_free_shuffles(
        splittable_join(callers, block_counts, "host").withColumn("tile", tile),
        "tile-seats",
    )


def _verify_candidates(
    members: DataFrame, probes: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Compare the sets within each tile by exact Jaccard similarity.

    Each set is assigned a ``leader`` from its component in the tile, preferring probes and then
    the lowest novelty. ``to`` holds the leader's document id.
    """
    assignments = union_all(
        side.select("tile", "set_id", "novelty", lit(side is members).alias("resident"))
        for side in (members, probes)
    )
    assignments = checkpoint_and_free_shuffles(assignments, "tile-members")
    candidate_sets = sets.join(
        broadcast_ids_if_small(assignments.select("set_id")), "set_id", "left_semi"
    )
    tiled_sets = splittable_join(
        assignments,
        candidate_sets.select("set_id", "id", "tokens"),
        "set_id",
        how="inner",
    )
    sort_cols = ["resident", "novelty", "set_id"]
    tiled_sets = tiled_sets.withColumn("leader", struct(*sort_cols))

    def assign_leaders(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([(name, "ascending") for name in sort_cols])
        tokens = tile["tokens"].combine_chunks()
        sizes = tokens.value_lengths().to_numpy()
        roots = find_component_roots(tokens.flatten().to_numpy(), sizes, percent)
        result = tile.drop_columns(["tokens", "leader"])
        result = result.append_column("leader", tile["leader"].take(roots))
        return result.append_column("to", tile["id"].take(roots))

    schema = tiled_sets.drop("tokens").withColumn("to", col("id")).schema
    return tiled_sets.groupBy("tile").applyInArrow(assign_leaders, schema)
