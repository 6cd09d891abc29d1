"""Near-duplicate clustering: LSH banding, exact verification, then connected components.

The texts in an LSH bucket are assigned to a *cell* keyed by the bucket's minimum member. A cluster
of near-duplicates is therefore compared in a few cells rather than once per band, and every
candidate pair shares a cell. Exact duplicates are processed as a single text. Tasks work on *tiles*
of bounded size and emit spanning edges, never all pairs.

A cell that fits in one tile is resolved in a single pass. An oversized cell is first split into
overlapping tiles, which connects a true near-duplicate cluster in linear time. Texts that are still
outside the cell's largest component and cannot be pruned are then compared with the rest of the
cell block by block. Splitting therefore loses no edges, and only these borderline texts cost more
than linear time.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.batches import chunk_by_size, make_text_udf
from duewatch.llm.corpus import hash_text, get_shuffle_partitions, stored
from duewatch.llm.resemblance import SIMILARITY_TOLERANCE, SimilarityConfig
from duewatch.operators.components import with_component
from duewatch.operators.joins import disable_broadcast, skew_join
from duewatch.operators.row_streams import map_row_streams
from duewatch.workspace import materialize

TEXTS_PER_TILE = 128
# A long text counts as one extra tile entry per this many bytes.
_BYTES_PER_TILE_ENTRY = 16_384


@stored
def similarity_classes(
    units: DataFrame,
    resemblance: SimilarityConfig,
    texts_per_tile: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Cluster rows of a key `unit` and a non-null `text`, returning `unit` and `component`.

    Units connected by a chain of similar texts share a component ID, which is otherwise arbitrary.
    """
    signature_udf = make_text_udf(units.sparkSession, resemblance.sign, "array<bigint>")
    # The 64-bit handle is only a lookup key: a collision adds a candidate but cannot merge texts.
    derived_columns = {
        "node": hash_text(F.col("text")),
        "handle": F.xxhash64("text"),
        "places": F.floor(F.octet_length("text") / _BYTES_PER_TILE_ENTRY) + 1,
    }
    hashed = units.withColumns(derived_columns)
    signed = materialize(
        hashed.withColumn("bands", signature_udf("text")).drop("text"), "signatures"
    )
    signed = signed.filter("size(bands) > 0")

    # Avoid a broadcast: candidates grow with the corpus and compress too well for size estimates.
    cells = disable_broadcast(_cells(signed, texts_per_tile))
    candidates = skew_join(hashed.select("handle", "text"), cells, ["handle"])
    texts = materialize(
        candidates.distinct().withColumns(derived_columns), "candidates"
    )
    links = _verify(_assign_overlapping_tiles(texts), resemblance)
    labels = _components(texts, links)

    unresolved = _unsettled(texts, labels, resemblance)
    if not unresolved.isEmpty():
        tiles = _build_block_pair_tiles(
            _linkable(unresolved, resemblance), texts_per_tile
        )
        extra_links = _verify(tiles, resemblance)
        if not extra_links.isEmpty():
            labels = _components(texts, links.union(extra_links))
    labelled = skew_join(signed, labels, ["node"], "left")
    return labelled.select("unit", F.coalesce("component", "node").alias("component"))


@stored
def _cells(signed: DataFrame, texts_per_tile: int) -> DataFrame:
    """Return the cells of each text that shares an LSH bucket, with each cell's tile count."""
    entries = signed.select("handle", "places", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("handle").alias("cell"), F.max("handle").alias("highest")
    )
    shared_buckets = materialize(
        buckets.filter("cell < highest").drop("highest"), "buckets"
    )
    members = materialize(
        entries.join(shared_buckets, "bucket").drop("bucket").distinct(), "members"
    )
    load_factor = F.sum("places") / texts_per_tile
    num_tiles = (
        F.when(load_factor <= 1, 1).otherwise(F.ceil(2 * load_factor)).alias("tiles")
    )
    with_tile_counts = skew_join(
        members, members.groupBy("cell").agg(num_tiles), ["cell"]
    )
    cells = F.sort_array(F.collect_set(F.struct("cell", "tiles")))
    return with_tile_counts.groupBy("handle").agg(cells.alias("cells"))


def _assign_overlapping_tiles(texts: DataFrame) -> DataFrame:
    """Hash each text into up to two tiles per cell, so that the overlap connects the tiles."""
    tile_indices = F.array(*(_hash_bucket(F.col("tiles"), seed) for seed in (1, 2)))
    assignments = texts.select("node", "text", F.inline("cells"))
    assignments = assignments.withColumn(
        "choice", F.explode(F.array_distinct(tile_indices))
    )
    return assignments.select(
        F.xxhash64("cell", "choice").alias("tile"), "node", "text"
    )


@stored
def _unsettled(
    texts: DataFrame, labels: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return the texts of oversized cells that contain multiple components, with their elements."""
    members = (
        texts.select("node", F.inline("cells")).filter("tiles > 1").join(labels, "node")
    )
    has_multiple_components = (F.min("component") != F.max("component")).alias("mixed")
    unresolved_cells = (
        members.groupBy("cell").agg(has_multiple_components).filter("mixed")
    )
    unresolved = skew_join(members, unresolved_cells, ["cell"], "left_semi")
    cells_by_text = unresolved.groupBy("node", "component").agg(
        F.collect_set("cell").alias("cells")
    )
    elements_udf = make_text_udf(
        texts.sparkSession, resemblance.element_lists, "array<bigint>"
    )
    oversized_cell_texts = texts.filter(
        F.exists("cells", lambda cell: cell["tiles"] > 1)
    ).drop("cells")
    return oversized_cell_texts.join(cells_by_text, "node").withColumn(
        "elements", elements_udf("text")
    )


@stored
def _linkable(crowd: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Drop texts with too many unique elements to match any other text in their cell.

    This prunes cells filled by a common passage or template in linear time. For a pair to match,
    the maximum partner size (`room`) of both texts must be at least the size of the smaller one.
    """
    elements = crowd.select("handle", F.explode("elements").alias("element"))
    element_counts = elements.groupBy("element").agg(
        F.count("*").alias("n"), F.min("handle").alias("handle")
    )
    unique_counts = (
        element_counts.filter("n = 1")
        .groupBy("handle")
        .agg(F.count("*").alias("private"))
    )
    candidates = crowd.withColumn("size", F.size("elements")).drop("elements")
    candidates = candidates.join(unique_counts, "handle", "left")
    max_overlap = F.col("size") - F.zeroifnull("private")
    candidates = candidates.filter(
        max_overlap + SIMILARITY_TOLERANCE >= resemblance.threshold * F.col("size")
    )
    candidates = candidates.withColumn(
        "room", resemblance.largest_partner(F.col("size"), max_overlap)
    )
    members = materialize(candidates, "rated").withColumn("cell", F.explode("cells"))
    min_sizes = (
        members.filter("room >= size")
        .groupBy("cell")
        .agg(F.min("size").alias("smallest"))
    )
    eligible = skew_join(members, min_sizes, ["cell"]).filter("room >= smallest")
    return eligible.select("cell", "node", "component", "places", "text")


def _build_block_pair_tiles(members: DataFrame, texts_per_tile: int) -> DataFrame:
    """Build tiles pairing each text outside a cell's largest component with the rest of the cell."""
    component_sizes = members.groupBy("cell", "component").agg(
        F.sum("places").alias("places")
    )
    outer_blocks = F.ceil((F.sum("places") - F.max("places")) / texts_per_tile)
    block_counts = component_sizes.groupBy("cell").agg(
        F.max(F.struct("places", "component"))["component"].alias("main"),
        outer_blocks.alias("outer_blocks"),
        F.ceil(F.max("places") / texts_per_tile).alias("main_blocks"),
    )
    with_block_counts = skew_join(
        members, block_counts.filter("outer_blocks > 0"), ["cell"]
    )
    in_main = F.expr("component = main")
    n_outer = F.col("outer_blocks")
    n_main = F.col("main_blocks")
    block_id = F.when(in_main, n_outer + _hash_bucket(n_main, 3)).otherwise(
        _hash_bucket(n_outer, 3)
    )
    partner_ids = F.sequence(
        F.lit(0), F.when(in_main, n_outer).otherwise(n_outer + n_main) - 1
    )
    block_pairs = with_block_counts.withColumn("own", block_id).withColumn(
        "partner", F.explode(partner_ids)
    )
    tile_id = F.xxhash64(
        "cell", F.least("own", "partner"), F.greatest("own", "partner")
    )
    return block_pairs.select(
        tile_id.alias("tile"), F.col("component").alias("node"), "text"
    )


def _hash_bucket(num_buckets: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "cell", "node"), num_buckets)


@stored
def _verify(tiles: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return edges between the nodes of similar texts, given `(tile, node, text)` rows."""

    def find_edges(rows: Iterable[tuple]) -> Iterator[tuple]:
        grouped_tiles = (list(tile) for _, tile in groupby(rows, itemgetter(0)))
        for chunk in chunk_by_size(
            grouped_tiles, size=lambda tile: sum(len(row[2]) for row in tile)
        ):
            tile_ids, nodes, texts = zip(*chain.from_iterable(chunk))
            node_to_index = {node: index for index, node in enumerate(nodes)}
            groups = np.array([node_to_index[node] for node in nodes])
            for src, dst in resemblance.spanning_links(
                texts, np.array(tile_ids), groups
            ):
                yield nodes[src], nodes[dst]

    tiles = tiles.withColumn("text", F.col("text").cast("binary"))
    sorted_tiles = tiles.repartition(
        get_shuffle_partitions(tiles), "tile"
    ).sortWithinPartitions("tile")
    return map_row_streams(sorted_tiles, find_edges, "node binary, other binary")


@stored
def _components(texts: DataFrame, links: DataFrame) -> DataFrame:
    nodes, edges = (
        df.withColumn("graph", F.lit(0)) for df in (texts.select("node"), links)
    )
    return with_component(nodes, edges, "graph").select("node", "component")
