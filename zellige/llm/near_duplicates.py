"""Exact Jaccard similarity self-join on word shingles, using parity sketches (see `parity_sketch`).

1. Shuffle the block keys of all sketches to find the keys shared by multiple documents.
2. Collect documents that share one of their rarest keys into candidate groups (the `circle` column). Every
   link (near-duplicate pair) falls within some group, and most documents belong to none.
3. Self-join each group within tasks, emitting only enough links to connect it rather than all pairs.
   Large groups are partitioned into tiles. Two independent partitionings connect a large duplicate cluster
   at linear cost; only members still outside the largest component are compared against every other tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zellige.llm.arrays import get_positions_in_runs, mark_run_starts
from zellige.llm.components import connected_components
from zellige.llm.documents import select_texts_by_id
from zellige.llm.exchange import apply_per_group, shuffle_records, compute_group_count
from zellige.llm.parity_sketch import Similarity
from zellige.operators.joins import lookup_join
from zellige.sources.scratch import materialize, materialize_and_clean_up

# One record per sketch key. Only a sketch's first key stores the set `size` and `spare`, the number of keys
# outside its rarest-first prefix. `kept` marks that first key and any key known to be shared.
_KEY_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("size", "<i4"),
        ("spare", "<i4"),
        ("kept", "?"),
        ("band", "i1"),
    ]
)
_TEXT_BYTES_PER_BUCKET = 8 << 20
# Fixed overhead added to a document's shingle count to estimate its load on a task.
LOAD_PER_DOCUMENT = 400


def find_near_duplicate_components(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_load: int = 100_000
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    Matching is exact, with no false negatives or false positives. `tile_load`, measured in shingles, bounds
    the data a task holds at once and does not affect the result.

    Null and empty texts form singleton components, and there is no limit on text length. Rows with a null id
    are dropped, duplicate ids keep the lexicographically greatest text, and other columns are ignored.
    """

    def compute_components() -> DataFrame:
        texts = select_texts_by_id(docs)
        sketches = _summarize_sketches(_find_shared_keys(texts, similarity))
        members = _build_candidate_groups(sketches)
        candidates = materialize(texts.join(members, "doc_id", "left_semi"))

        initial_tiles = _assign_initial_tiles(
            members.withColumn("component_id", F.col("doc_id")), tile_load
        )
        components = connected_components(
            _join_tiles(initial_tiles, candidates, similarity, tile_load)
        )
        remaining_tiles = _assign_remaining_tiles(
            _with_component_id(
                members.filter(F.col("circle_load") > tile_load), components
            ),
            tile_load,
        )
        if not remaining_tiles.isEmpty():
            links = _join_tiles(remaining_tiles, candidates, similarity, tile_load)
            components = connected_components(components.union(links))

        sizes = sketches.select("doc_id", "size").union(
            texts.select("doc_id", F.lit(0))
        )
        return _with_component_id(
            sizes.groupBy("doc_id").agg(
                F.max("size").cast("bigint").alias("n_shingles")
            ),
            components,
        )

    return materialize_and_clean_up(docs.sparkSession, compute_components)


def _find_shared_keys(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the first key of every sketch, plus all keys that occur in more than one sketch."""

    def emit_keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        shingle_sets = similarity.hashed_sets(similarity.words(batch["text"]))
        sketches = similarity.sketch(shingle_sets)
        keys, sketch_ids = sketches.keys()
        records = np.zeros(len(keys), _KEY_DTYPE)
        records["key"] = keys.view(np.int64)
        records["doc_id"] = batch["doc_id"].to_numpy()[sketches.owner][sketch_ids]
        records["band"] = sketches.band[sketch_ids]
        _, first_indices, counts = np.unique(
            sketch_ids, return_index=True, return_counts=True
        )
        records["size"][first_indices] = shingle_sets.sizes[sketches.owner]
        records["spare"][first_indices] = counts - sketches.tolerance - 1
        records["kept"][first_indices] = True
        # Salt hot keys to avoid skew: only a key's first occurrence in the batch goes to that key's bucket.
        records = _keep_shared_keys(records)
        yield records, records["key"] + get_positions_in_runs(
            mark_run_starts(records["key"])
        )

    def filter_bucket(records: np.ndarray) -> pa.Table:
        records = _keep_shared_keys(records)
        filtered = records[records["kept"]]
        return pa.table(
            {
                field: np.ascontiguousarray(filtered[field])
                for field in _KEY_DTYPE.names
                if field != "kept"
            }
        )

    num_buckets = compute_group_count(
        texts.sparkSession,
        texts.agg(F.sum(F.length("text"))).first()[0],
        _TEXT_BYTES_PER_BUCKET,
    )
    schema = "key bigint, doc_id bigint, size int, spare int, band tinyint"
    return materialize(
        shuffle_records(
            texts, _KEY_DTYPE, emit_keys, num_buckets, filter_bucket, schema
        )
    )


def _keep_shared_keys(records: np.ndarray) -> np.ndarray:
    records = records.take(np.argsort(np.ascontiguousarray(records["key"])))
    is_duplicate = ~mark_run_starts(records["key"])
    records["kept"] |= is_duplicate | np.roll(is_duplicate, -1)
    return records


def _summarize_sketches(keys: DataFrame) -> DataFrame:
    """Return each sketch's `doc_id`, `size` and `leaders`: the minimum `doc_id` of each shared key in its prefix."""
    key_stats = keys.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("leader")
    )
    keys_with_stats = lookup_join(
        keys, materialize(key_stats), ["key"], how="inner", spread_by=["doc_id"]
    )
    # Keys that tie in this ordering have the same leader, so no tiebreaker is needed.
    prefix_leaders = F.expr(
        "slice(ranked.leader, 1, greatest(size(ranked) - spare, 0))"
    )
    return materialize(
        keys_with_stats.groupBy("doc_id", "band")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "leader"))).alias("ranked"),
            F.max("size").alias("size"),
            F.max("spare").alias("spare"),
        )
        .select("doc_id", "size", F.array_distinct(prefix_leaders).alias("leaders"))
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return `circle, doc_id, load, circle_load` for candidate groups with at least two members.

    Documents with the same leader share a group. The group id (`circle`) is the minimum leader across those
    documents, which merges the many leaders of a near-duplicate cluster without chaining unrelated clusters.
    """
    load = (F.col("size") + LOAD_PER_DOCUMENT).alias("load")
    min_leader = F.array_min("leaders").alias("least")
    doc_leaders = sketches.select(
        "doc_id", load, min_leader, F.explode("leaders").alias("leader")
    )
    group_ids = materialize(
        doc_leaders.groupBy("leader").agg(
            F.min("least").alias("circle"), F.count("*").alias("followers")
        )
    )
    assignments = lookup_join(
        doc_leaders,
        group_ids.filter("followers > 1"),
        ["leader"],
        how="inner",
        spread_by=["doc_id"],
    )
    members = materialize(assignments.select("circle", "doc_id", "load").distinct())
    group_loads = materialize(
        members.groupBy("circle").agg(F.sum("load").alias("circle_load"))
    )
    return lookup_join(members, group_loads, ["circle"], spread_by=["doc_id"])


def _assign_initial_tiles(members: DataFrame, tile_load: int) -> DataFrame:
    """Assign each small candidate group to one tile, and hash-partition large groups twice with different seeds."""
    num_tiles = F.ceil(F.col("circle_load") / tile_load)
    replicated = members.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), (num_tiles > 1).cast("int")))
    )
    return materialize(
        replicated.withColumn(
            "tile",
            _compute_tile_id(
                F.col("cut"), _hash_partition_id(num_tiles, F.col("cut")), num_tiles
            ),
        )
    )


def _assign_remaining_tiles(members: DataFrame, tile_load: int) -> DataFrame:
    """Assign tiles so each member outside its group's largest component is compared with every other member.

    Members of the largest component get non-negative partition ids, and all others get negative ids.
    Each tile is a pair of partitions, at least one of which is outside the largest component.
    """
    loads = members.groupBy("circle", "circle_load", "component_id").agg(
        F.sum("load").alias("load")
    )
    main_components = loads.groupBy("circle", "circle_load").agg(
        F.max(F.struct("load", "component_id")).alias("main")
    )
    disconnected_groups = main_components.filter("main.load < circle_load").select(
        "circle",
        F.col("main.component_id").alias("main_id"),
        F.ceil(F.col("main.load") / tile_load).alias("inner_parts"),
        F.ceil((F.col("circle_load") - F.col("main.load")) / tile_load).alias(
            "outer_parts"
        ),
    )
    is_main = F.col("component_id") == F.col("main_id")
    inner_parts = F.col("inner_parts")
    outer_parts = F.col("outer_parts")
    return materialize(
        lookup_join(
            members,
            materialize(disconnected_groups),
            ["circle"],
            how="inner",
            spread_by=["doc_id"],
        )
        .withColumn(
            "part",
            F.when(is_main, _hash_partition_id(inner_parts, F.lit(2))).otherwise(
                -1 - _hash_partition_id(outer_parts, F.lit(2))
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(-outer_parts, F.when(is_main, -1).otherwise(inner_parts - 1))
            ),
        )
        .withColumn(
            "tile",
            _compute_tile_id(
                F.least("part", "other"),
                F.greatest("part", "other"),
                inner_parts + outer_parts,
            ),
        )
        .select("doc_id", "component_id", "load", "tile")
    )


def _join_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity, tile_load: int
) -> DataFrame:
    """Return links between the components in each tile, at most one per document. Small tiles are batched."""

    def find_component_links(table: pa.Table) -> pa.Table:
        old_ids = table["component_id"].to_numpy()
        new_ids = similarity.connect(table["text"].combine_chunks(), old_ids)
        high, low = np.unique(
            [old_ids[old_ids != new_ids], new_ids[old_ids != new_ids]], axis=1
        )
        return pa.table({"high": high, "low": low})

    num_groups = compute_group_count(
        tiles.sparkSession, tiles.agg(F.sum("load")).first()[0], tile_load
    )
    doc_groups = tiles.groupBy("doc_id", "component_id").agg(
        F.collect_set(F.pmod("tile", F.lit(num_groups))).alias("groups")
    )
    replicated = texts.join(doc_groups, "doc_id").select(
        "component_id", "text", F.explode("groups").alias("group")
    )
    return apply_per_group(replicated, find_component_links, "high bigint, low bigint")


def _hash_partition_id(num_partitions: Column, seed: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", seed), num_partitions)


def _compute_tile_id(row: Column, column: Column, num_columns: Column) -> Column:
    """Number a candidate group's tiles consecutively so they are distributed across tasks."""
    return F.hash("circle") + row * num_columns + column


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
