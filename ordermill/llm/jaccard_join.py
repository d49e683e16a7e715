"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

1. Collapse documents with identical shingle sets into a single node.
2. Prune sets with too many singleton shingles (found in no other set) to reach the threshold.
3. Sort each remaining set's shingles by ascending frequency and apply prefix filtering: similar
   sets must share a shingle within a short prefix, and are assigned to that shingle's group.
4. Split each group into bounded blocks and join each pair of blocks (a tile) using a prefix tree.
   In hot groups, near duplicates that provably form a clique are only compared to sets outside it.
5. Emit link counts and spanning edges instead of all pairs, then compute connected components.

Shingles are compared by 57-bit hashes and whole sets by 128-bit hashes.
"""

from collections import defaultdict
from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
)

from ordermill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    lengths_to_row_indices,
    run_start_mask,
)
from ordermill.llm.cliques import find_cliques
from ordermill.llm.components import connected_components
from ordermill.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    MAX_ID,
    pack_with_key,
    select_keyed_texts,
    map_arrow_batches,
    apply_text_udf,
    stage,
    unpack_rows,
)
from ordermill.llm.prefix_tree import SetBlock, find_similar_sets
from ordermill.llm.words import Words, hash_ngrams, mix64
from ordermill.operators.joins import skew_aware_join

# Width of a shingle hash. The remaining high bits store the shingle's frequency bucket.
HASH_BITS = 57
# Extra fraction of shingles sampled in step 2, on top of 1 - threshold. That step only prunes sets
# that cannot match, so a smaller margin adds work downstream but does not change the result.
SCREENING_MARGIN = 0.15
# Shingles per unit of block capacity. Every set uses at least one unit.
SHINGLES_PER_PLACE = 512


def link_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 1024,
) -> DataFrame:
    """Add `n_shingles`, `component_id`, `n_links` and `is_first` to every row.

    Each document is represented by its distinct n-grams of `shingle_words` words, after ASCII
    lowercasing and splitting on ASCII whitespace; a shorter text yields one shingle. Two rows are
    linked if their Jaccard similarity is at least `threshold`. `component_id` is the minimum
    `doc_id` in the connected component, and `is_first` flags that document. Null and blank texts
    have an empty set and no links. Duplicate rows are linked to each other.

    There are no false negatives. Near duplicates within half the allowed distance of their common
    core cost one comparison each; `n` other sets in a group replicate each of the group's sets
    `n / block_sets` times.
    """
    rows = pack_with_key(docs)
    joined = rows.join(
        _compute_dedup_decisions(rows, shingle_words, threshold, block_sets),
        KEY_COLUMNS,
    )
    first_id = col("first._id")
    return unpack_rows(
        joined,
        n_shingles=col("size"),
        component_id=when(first_id != MAX_ID, first_id).otherwise(col("_row.doc_id")),
        n_links=col("n_links"),
        is_first=col("first") == struct(*KEY_COLUMNS),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 1024,
) -> DataFrame:
    """Keep exactly one row per `link_near_duplicates` component: the one with the lowest ID."""
    rows = pack_with_key(docs)
    decisions = _compute_dedup_decisions(rows, shingle_words, threshold, block_sets)
    canonical = decisions.filter(col("first") == struct(*KEY_COLUMNS))
    return unpack_rows(
        rows.join(canonical.select(*KEY_COLUMNS), KEY_COLUMNS).dropDuplicates(
            KEY_COLUMNS
        )
    )


def _compute_dedup_decisions(
    rows: DataFrame, shingle_words: int, threshold: float, block_sets: int
) -> DataFrame:
    """Return each document's shingle set `size`, `n_links` and its component's `first` key."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold lies above 0 and at most at 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = select_keyed_texts(rows)
    summarize = partial(_summarize_shingle_sets, shingle_words=shingle_words)
    schema = f"{KEY_SCHEMA}, size long, set_id binary, short_id long"
    summaries = stage(map_arrow_batches(texts, summarize, schema), "outlines")
    nodes = (
        summaries.filter(col("size") > 0)
        .groupBy("set_id", "short_id", "size")
        .agg(F.min(struct(*KEY_COLUMNS)).alias("first"), count("*").alias("copies"))
        .join(
            _count_singleton_shingles(texts, shingle_words, ratio), "short_id", "left"
        )
    )
    nodes = stage(nodes.withColumn("node", monotonically_increasing_id()), "nodes")

    candidates = nodes.filter(
        coalesce("private", lit(0)) <= _max_missing_shingles(ratio)
    )
    shingles = apply_text_udf(
        "text",
        lambda batch: to_list_array(*_build_shingle_sets(batch, shingle_words)),
        "array<long>",
    )
    sets = texts.join(candidates.select("first.*", "node"), KEY_COLUMNS).dropDuplicates(
        KEY_COLUMNS
    )
    sets = stage(sets.select("node", shingles.alias("shingles")), "sets")
    set_links = _aggregate_links_by_set(
        nodes,
        _compute_links(_build_ordered_sets(sets, candidates, ratio), ratio, block_sets),
    )
    return (
        skew_aware_join(summaries, set_links, "set_id", "left")
        .select(
            *KEY_COLUMNS,
            "size",
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("first", struct(*KEY_COLUMNS)).alias("first"),
        )
        .dropDuplicates(KEY_COLUMNS)
    )


def _max_missing_shingles(threshold: Fraction) -> Column:
    """Return how many of a set's shingles another set can lack and still meet the threshold."""
    scaled_slack = col("size") * (threshold.denominator - threshold.numerator)
    return call_function("div", scaled_slack, lit(threshold.denominator))


def _count_singleton_shingles(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Count the shingles unique to each set, sampling only hashes below a fixed cutoff."""
    hash_cutoff = int((1 - threshold + SCREENING_MARGIN) * 2**HASH_BITS)

    def sample_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = _build_shingle_sets(batch["text"], shingle_words)
        short_ids = np.repeat(
            _compute_set_ids(shingles, offsets)[:, 0], np.diff(offsets)
        )
        is_sampled = shingles < hash_cutoff
        return pa.record_batch(
            {"shingle": shingles[is_sampled], "short_id": short_ids[is_sampled]}
        )

    return (
        map_arrow_batches(
            texts.select("text"), sample_shingles, "shingle long, short_id long"
        )
        .groupBy("shingle")
        .agg(F.min("short_id").alias("short_id"), F.max("short_id").alias("last_id"))
        .filter(col("short_id") == col("last_id"))
        .groupBy("short_id")
        .agg(count("*").alias("private"))
    )


def _build_ordered_sets(
    sets: DataFrame, nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each set's shared `shingles` in global order and the `groups` of its prefix.

    Shingles are grouped by the lowest node ID that contains them. Near duplicates share most of
    their prefix, so they are co-located in a few groups rather than in one group per shingle.
    """
    postings = sets.select("node", explode("shingles").alias("shingle"))
    frequency_bucket = shiftleft(floor(log2("holders")), HASH_BITS)
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("group"))
        .filter(col("holders") > 1)
        .select("shingle", (frequency_bucket + col("shingle")).alias("place"), "group")
    )
    entries = sort_array(collect_list(struct("place", "group"))).alias("entries")
    # Singleton shingles sort first, so they count toward the prefix length.
    prefix_length = (
        _max_missing_shingles(threshold) + 1 - (col("size") - size("entries"))
    )
    groups = array_distinct(F.slice("entries.group", 1, prefix_length.cast("int")))
    ordered_sets = (
        skew_aware_join(postings, stage(shared_shingles, "shared-shingles"), "shingle")
        .repartition("node")
        .groupBy("node")
        .agg(entries)
        .join(nodes, "node")
        .filter(prefix_length > 0)
        .withColumns({"shingles": col("entries.place"), "groups": groups})
        .select("node", "size", "copies", "shingles", "groups")
    )
    return stage(ordered_sets, "ordered-sets")


def _compute_links(
    ordered_sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Return partial `links` counts per `node`, each with a `root` reachable via those links."""
    cliques = find_cliques(_find_hot_group_sets(ordered_sets, block_sets), threshold)
    sets = ordered_sets.join(cliques.select("node", "root"), "node", "left")
    # Treat a set that belongs to no clique as a singleton clique.
    tiles = _tiles(sets.withColumn("clique", coalesce("root", "node")), block_sets)
    links = tiles.groupBy("group", "low", "high").applyInArrow(
        _make_tile_join(threshold), "node long, root long, links long"
    )
    return stage(links.unionByName(cliques), "links")


def _set_weight() -> Column:
    """Return the amount of block capacity a set uses."""
    return greatest(lit(1), col("size") / SHINGLES_PER_PLACE)


def _find_hot_group_sets(ordered_sets: DataFrame, block_sets: int) -> DataFrame:
    """Return the sets in groups that exceed one block, each with its largest group as `crowd`."""
    members = ordered_sets.select("node", "size", explode("groups").alias("group"))
    group_weights = members.groupBy("group").agg(F.sum(_set_weight()).alias("places"))
    hot_groups = stage(
        group_weights.filter(col("places") > block_sets), "crowded-groups"
    )
    largest_group = F.max(struct("places", "group"))["group"].alias("crowd")
    assignments = (
        skew_aware_join(members, hot_groups, "group").groupBy("node").agg(largest_group)
    )
    return stage(ordered_sets.drop("groups").join(assignments, "node"), "crowds")


def _count_blocks_per_group(members: DataFrame, block_sets: int) -> DataFrame:
    """Return the largest clique (`core`) and block counts for each group with candidate pairs.

    `inner` is the number of blocks for the core, and `outer` the number for all other sets.
    """

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / block_sets).cast("int")

    clique = when(col("root").isNotNull(), struct("places", "root"))
    core_weight = coalesce("largest.places", lit(0))
    groups = (
        members.groupBy("group", "root")
        .agg(count("*").alias("sets"), F.sum(_set_weight()).alias("places"))
        .groupBy("group")
        .agg(
            *(F.sum(c).alias(c) for c in ("sets", "places")),
            F.max(clique).alias("largest"),
        )
        .filter((col("sets") > 1) & (col("places") > core_weight))
        .select(
            "group",
            col("largest.root").alias("core"),
            count_blocks(core_weight).alias("inner"),
            count_blocks(col("places") - core_weight).alias("outer"),
        )
    )
    return stage(groups, "groups")


def _tiles(sets: DataFrame, block_sets: int) -> DataFrame:
    """Replicate each set to every block pair (`low`, `high`) that includes its `block`.

    Outer blocks are numbered first and paired with all blocks. Inner blocks hold a single clique,
    so they do not need to be paired with each other.
    """
    members = sets.withColumn("group", explode("groups"))
    n_inner = col("inner")
    n_outer = col("outer")
    node_hash = F.hash("node")
    is_inner = col("clique") == col("core")
    block = when(is_inner, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    n_tiles = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    return (
        skew_aware_join(
            members,
            _count_blocks_per_group(members, block_sets),
            "group",
            spread_by="node",
        )
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .select(
            "group",
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
            F.filter("groups", lambda group: group < col("group")).alias(
                "earlier_groups"
            ),
            *("block", "node", "clique", "size", "copies", "shingles"),
        )
    )


def _make_tile_join(threshold: Fraction) -> Callable[[pa.Table], pa.Table]:
    """Build a function that joins the two blocks of a tile.

    It returns each linked set's matching row count (`links`) and lowest reachable node (`root`).
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        adjacency = _similar_pair_mask(tile, _candidate_pair_mask(tile), threshold)
        adjacency |= adjacency.T
        linked_rows = np.flatnonzero(adjacency.any(axis=1))
        roots = np.full(len(tile), -1)
        for row in linked_rows:
            frontier = [row] if roots[row] < 0 else []
            while len(frontier):
                roots[frontier] = nodes[row]
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
        links = np.array(
            [copies[adjacency[row]].sum() for row in linked_rows], np.int64
        )
        return pa.table(
            {"node": nodes[linked_rows], "root": roots[linked_rows], "links": links}
        )

    return join_tile


def _candidate_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of the pairs to compare in this tile.

    Each pair is evaluated once: within its clique, or in one tile of the first group it shares.
    """
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    cliques = tile["clique"].to_numpy()
    is_candidate = np.outer(blocks == low, blocks == high) & np.not_equal.outer(
        cliques, cliques
    )
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    rows_by_earlier_group = defaultdict(list)
    for row, groups in enumerate(tile["earlier_groups"].to_pylist()):
        for group in groups:
            rows_by_earlier_group[group].append(row)
    for rows in rows_by_earlier_group.values():
        is_candidate[np.ix_(rows, rows)] = False
    return is_candidate


def _similar_pair_mask(
    tile: pa.Table, due: np.ndarray, threshold: Fraction
) -> np.ndarray:
    build_rows = np.flatnonzero(due.any(axis=1))
    probe_rows = np.flatnonzero(due.any(axis=0))
    is_similar = np.zeros_like(due)
    if len(build_rows):
        shingles, offsets = flatten_lists(tile["shingles"].combine_chunks())
        sets = np.split(np.unique(shingles, return_inverse=True)[1], offsets[1:-1])
        sizes = tile["size"].to_numpy()
        blocks = (
            SetBlock([sets[i] for i in side], sizes[side])
            for side in (build_rows, probe_rows)
        )
        for set_idx, matches in find_similar_sets(*blocks, threshold):
            is_similar[build_rows[set_idx], probe_rows[matches]] = True
    return is_similar & due


def _aggregate_links_by_set(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return `n_links` and the component's `first` key for each set with links or duplicates."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_sets = (
        nodes.join(link_counts, "node", "left")
        .join(connected_components(links.select("node", "root")), "node", "left")
        .select(
            "set_id",
            "first",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    linked_sets = stage(linked_sets.filter(col("n_links") > 0), "related-sets")
    first_keys = linked_sets.groupBy("root").agg(F.min("first").alias("first"))
    return skew_aware_join(linked_sets.drop("first"), first_keys, "root").select(
        "set_id", "first", "n_links"
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    # Zero-pad between texts to complete the single shingle of a short text.
    positions = (
        np.arange(len(words)) + lengths_to_row_indices(words.counts) * shingle_words
    )
    padded_hashes = np.zeros(len(words) + len(texts) * shingle_words, np.uint64)
    padded_hashes[positions] = words.hashes()
    required_words = np.repeat(np.minimum(words.counts, shingle_words), words.counts)
    is_start = words.room() >= required_words
    hashes = hash_ngrams(padded_hashes, range(shingle_words))[positions[is_start]]
    shingles = (hashes >> (64 - HASH_BITS)).view(np.int64)
    offsets = lengths_to_offsets(is_start)[words.bounds]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[offsets < len(shingles)]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def _compute_set_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Fingerprint each set with two independent 64-bit hash sums."""
    mixed = mix64(shingles.view(np.uint64))
    sums = [
        np.diff(lengths_to_offsets(hashes.view(np.int64))[offsets])
        for hashes in (mixed, mix64(mixed))
    ]
    return np.stack(sums, axis=1)


def _summarize_shingle_sets(
    batch: pa.RecordBatch, shingle_words: int
) -> pa.RecordBatch:
    shingles, offsets = _build_shingle_sets(batch["text"], shingle_words)
    ids = _compute_set_ids(shingles, offsets)
    return (
        batch.select(KEY_COLUMNS)
        .append_column("size", pa.array(np.diff(offsets)))
        .append_column(
            "set_id", to_binary_array(ids.ravel(), 16 * np.arange(len(ids) + 1))
        )
        .append_column("short_id", pa.array(ids[:, 0].copy()))
    )
