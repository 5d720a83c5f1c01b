"""Group near duplicates: MinHash LSH, signature prefilter, exact check, connected components.

Texts with identical shingle sets form one node. Nodes in the same LSH bucket are compared in two
passes. The first compares each node only with the bucket's hub (its smallest node id), which
connects large clusters in linear time. The second compares nodes that are still disconnected with
the rest of their bucket, in tiles of bounded size. No candidate is dropped, and neither pass
materializes all pairs in a bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fairlake.llm.batches import map_groups, map_texts, iter_run_slices
from fairlake.llm.components import connected_components
from fairlake.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    first_per_key,
    replicate_documents,
    text_or_empty,
)
from fairlake.llm.lookups import join_lookup, checkpoint_and_free_shuffle
from fairlake.llm.minhash import MinHash

_SIGNED = "n_shingles long, set_digest binary, signature binary, buckets array<long>"


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the document key per row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts
    with no words match nothing. Duplicate rows belong to one group, from which only one row is
    kept. Null ids sort last, so a component's id is null only if all of its ids are null.
    """
    signatures = map_texts(docs, minhash.sign, _SIGNED, document_key())
    signatures = checkpoint_and_free_shuffle(
        signatures.withColumn("row", monotonically_increasing_id())
    )
    duplicate_sets = signatures.filter(col("n_shingles") > 0).groupBy("set_digest")
    duplicate_sets = duplicate_sets.agg(
        F.min("row").alias("node"), count("*").alias("rows")
    )
    duplicate_sets = checkpoint_and_free_shuffle(
        duplicate_sets.filter(col("rows") > 1).drop("rows")
    )
    rows = join_lookup(signatures, duplicate_sets, "set_digest", "row", "left")
    rows = rows.withColumn("node", coalesce("node", "row"))

    nodes = rows.filter((col("node") == col("row")) & (col("n_shingles") > 0))
    members = _find_candidate_buckets(
        nodes.select("node", explode("buckets").alias("bucket"))
    )
    candidates = signatures.withColumnRenamed("row", "node").join(
        members, "node", "semi"
    )
    texts = first_per_key(
        docs.select(*document_key(), text_or_empty()), signatures, col("key_id")
    )
    contents = texts.join(candidates, DOCUMENT_KEY_COLUMNS)
    contents = checkpoint_and_free_shuffle(
        contents.select("node", "signature", col("text").cast("binary"))
    )

    roots = connected_components(
        _find_duplicate_edges(_build_hub_tiles(members, tile_rows), contents, minhash)
    )
    remaining_edges = checkpoint_and_free_shuffle(
        _find_duplicate_edges(
            _build_remaining_tiles(members, roots, tile_rows), contents, minhash
        )
    )
    if not remaining_edges.isEmpty():
        roots = connected_components(remaining_edges.union(roots))
    return _assign_component_ids(
        rows.select("doc_id", *DOCUMENT_KEY_COLUMNS, "n_shingles", "row", "node"), roots
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate to one row per :func:`near_duplicate_groups` group, preserving all columns."""
    groups = near_duplicate_groups(docs, minhash)
    return replicate_documents(
        docs, groups.withColumn("copies", col("kept").cast("long"))
    )


def _find_candidate_buckets(node_buckets: DataFrame) -> DataFrame:
    """Return the members of each multi-node ``bucket``, with its smallest ``node`` as ``hub``."""
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("rows")
    )
    shared_buckets = checkpoint_and_free_shuffle(
        buckets.filter(col("rows") > 1).drop("rows")
    )
    return checkpoint_and_free_shuffle(
        join_lookup(node_buckets, shared_buckets, "bucket", "node")
    )


def _build_hub_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Build tiles that compare each hub once with every node in its buckets."""
    hub_members = checkpoint_and_free_shuffle(
        members.select(col("hub").alias("group"), "node").distinct()
    )
    grid_shapes = hub_members.groupBy("group").agg(
        *_tile_grid_shape(lit(1), count("*"), tile_rows)
    )
    nodes = join_lookup(
        hub_members, checkpoint_and_free_shuffle(grid_shapes), "group", "node"
    ).withColumn("root", col("node"))
    return _split_into_tiles(nodes.withColumn("asks", col("node") == col("group")))


def _build_remaining_tiles(
    members: DataFrame, roots: DataFrame, tile_rows: int
) -> DataFrame:
    """Build tiles that compare nodes outside a group's largest component with the whole group."""
    group_members = _merge_overlapping_buckets(
        members.filter(col("node") != col("hub")), roots
    )
    component_sizes = group_members.groupBy("group", "root").count()
    shape_cols = _tile_grid_shape(
        F.sum("count") - F.max("count"), F.sum("count"), tile_rows
    )
    grid_shapes = component_sizes.groupBy("group").agg(
        max_by("root", "count").alias("largest"), *shape_cols
    )
    nodes = join_lookup(
        group_members, checkpoint_and_free_shuffle(grid_shapes), "group", "node"
    )
    return _split_into_tiles(nodes.withColumn("asks", col("root") != col("largest")))


def _merge_overlapping_buckets(
    non_hub_members: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the nodes of multi-component buckets, merging similar buckets into one ``group``.

    Similar texts below the threshold collide in many bands, and merging avoids comparing them
    repeatedly. The choice of grouping does not affect which duplicates are found.
    """
    min_hubs = non_hub_members.groupBy("node").agg(F.min("hub").alias("home"))
    enriched = join_lookup(
        non_hub_members,
        checkpoint_and_free_shuffle(_with_root(min_hubs, roots, "home")),
        "node",
        "bucket",
    )
    buckets = enriched.groupBy("bucket").agg(
        percentile_approx("home", 0.5, 100).alias("group"),
        (F.min("root") < F.max("root")).alias("divided"),
    )
    merged = join_lookup(
        enriched,
        checkpoint_and_free_shuffle(buckets.filter("divided")),
        "bucket",
        "node",
    )
    return checkpoint_and_free_shuffle(
        merged.select("group", "node", "root").distinct()
    )


def _tile_grid_shape(n_probes: Column, n_nodes: Column, tile_rows: int) -> list[Column]:
    return [
        ceil(n_probes / tile_rows).alias("height"),
        ceil(n_nodes / tile_rows).alias("width"),
    ]


def _split_into_tiles(nodes: DataFrame) -> DataFrame:
    """Tile each ``group``, with probe nodes (``asks``) on the left and all nodes on the right."""

    def hash_index(size_col: str) -> Column:
        return pmod(xxhash64("node"), col(size_col))

    def explode_indices(size_col: str) -> Column:
        return explode(sequence(lit(0).cast("long"), col(size_col) - 1))

    left = nodes.filter("asks").withColumns(
        {"y": hash_index("height"), "is_left": lit(True)}
    )
    right = nodes.withColumns({"x": hash_index("width"), "is_left": lit(False)})
    left = left.withColumn("x", explode_indices("width"))
    right = right.withColumn("y", explode_indices("height"))
    tile_id = xxhash64("group", "x", "y").alias("tile")
    return left.unionByName(right).select(tile_id, "node", "root", "asks", "is_left")


def _find_duplicate_edges(
    tiles: DataFrame, contents: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough verified edges to connect every near-duplicate pair in ``tiles``.

    Texts are shuffled only to tiles where their signature matched a candidate.
    """
    signatures = tiles.join(contents.select("node", "signature"), "node")
    candidate_schema = "tile long, node long, root long, partners array<long>"
    candidates = map_groups(
        signatures, "tile", partial(_screen, minhash), candidate_schema
    )
    texts = candidates.join(contents.select("node", "text"), "node")
    return map_groups(
        texts,
        "tile",
        partial(_verify_candidate_pairs, minhash),
        "left long, right long",
    )


def _screen(minhash: MinHash, table: pa.Table) -> list:
    """Return nodes in pairs that pass the signature prefilter. Left nodes list their matches."""
    tile_ids, nodes, roots, is_probe, is_left = (
        table[name].to_numpy() for name in ("tile", "node", "root", "asks", "is_left")
    )
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8)
    signatures = signatures.reshape(len(table), -1)
    row_indices, partners = [], []
    for tile in iter_run_slices(tile_ids):
        right_rows = tile.start + np.flatnonzero(~is_left[tile])
        matched_right_rows = set()
        for left in tile.start + np.flatnonzero(is_left[tile]):
            # A pair of probe nodes appears in both orders, so compare only one of them.
            is_new_pair = ~is_probe[right_rows] | (nodes[right_rows] > nodes[left])
            candidates = right_rows[is_new_pair & (roots[right_rows] != roots[left])]
            matches = candidates[
                minhash.may_be_linked(signatures[left], signatures[candidates])
            ]
            if len(matches):
                row_indices.append(left)
                partners.append(nodes[matches])
                matched_right_rows.update(matches)
        row_indices += matched_right_rows
        partners += [nodes[:0]] * len(matched_right_rows)
    return [tile_ids[row_indices], nodes[row_indices], roots[row_indices], partners]


def _verify_candidate_pairs(minhash: MinHash, table: pa.Table) -> list:
    """Return the left and right endpoints of the verified edges in a batch of tiles."""
    columns = [table[name].to_numpy() for name in ("node", "root", "partners", "text")]
    tiles = (
        [column[tile] for column in columns]
        for tile in iter_run_slices(table["tile"].to_numpy())
    )
    edges = [edge for tile in tiles for edge in _find_tile_edges(minhash, *tile)]
    return [[left for left, _ in edges], [right for _, right in edges]]


def _find_tile_edges(
    minhash: MinHash, nodes, roots, partners, texts
) -> set[tuple[int, int]]:
    """Verify candidate pairs on their full shingle sets, skipping pairs already connected.

    Each node is compared with all its candidates at once using shingle hashes, and matches are
    confirmed on the actual words. Returns an edge from each merged root to the smallest root in
    its component, which keeps paths short.
    """
    shingle_hashes = [minhash.hashed_shingles(text) for text in texts]
    sizes = np.array([len(hashes) for hashes in shingle_hashes])
    encoded = pa.array(np.concatenate(shingle_hashes)).dictionary_encode()
    shingle_ids = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    last_seen_in = np.full(len(encoded.dictionary), -1, np.int32)
    node_order = np.argsort(nodes)
    components = roots.copy()
    for left, partner_ids in enumerate(partners):
        right_rows = node_order[np.searchsorted(nodes, partner_ids, sorter=node_order)]
        right_rows = right_rows[components[right_rows] != components[left]]
        if not len(right_rows):
            continue
        last_seen_in[shingle_ids[left]] = left
        is_shared = (
            last_seen_in.take(
                np.concatenate([shingle_ids[i] for i in right_rows.tolist()])
            )
            == left
        )
        overlaps = np.add.reduceat(
            is_shared, np.cumsum(sizes[right_rows]) - sizes[right_rows]
        )
        matches = right_rows[
            minhash.suffices(overlaps, sizes[left] + sizes[right_rows])
        ]
        left_shingles = minhash.shingles(texts[left]) if len(matches) else None
        for right in matches:
            disconnected = components[right] != components[left]
            if disconnected and minhash.are_linked(
                left_shingles, minhash.shingles(texts[right])
            ):
                low, high = sorted(components[[left, right]])
                components[components == high] = low
    return {
        (root, min_root)
        for root, min_root in zip(roots, components)
        if root != min_root
    }


def _with_root(rows: DataFrame, roots: DataFrame, spread_by: str) -> DataFrame:
    joined = join_lookup(rows, roots, "node", spread_by, "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _assign_component_ids(rows: DataFrame, roots: DataFrame) -> DataFrame:
    rows = checkpoint_and_free_shuffle(_with_root(rows, roots, "row"))
    canonical_row = F.min(struct(isnull("doc_id"), "doc_id", "key_hash", "row"))
    groups = rows.groupBy("root").agg(
        canonical_row.alias("first"), count("*").alias("rows")
    )
    groups = checkpoint_and_free_shuffle(groups.filter(col("rows") > 1).drop("rows"))
    return join_lookup(rows, groups, "root", "row", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        (coalesce("first.row", "row") == col("row")).alias("kept"),
        *DOCUMENT_KEY_COLUMNS,
    )
