"""Compute exact near-duplicate counts per document without materialising the pairs.

Links (near-duplicate pairs) never cross the components from `near_duplicates`, so documents are only compared
within a component. Identical texts are deduplicated and weighted by their number of copies. Large components are
partitioned, and each pair of partitions is a tile that one task joins using parity sketches.
Tasks return a count per document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zellige.llm.arrays import get_run_offsets, mark_run_starts
from zellige.llm.documents import select_texts_by_id
from zellige.llm.exchange import apply_per_group, compute_group_count
from zellige.llm.near_duplicates import (
    LOAD_PER_DOCUMENT,
    find_near_duplicate_components,
)
from zellige.llm.parity_sketch import Similarity
from zellige.operators.joins import lookup_join
from zellige.sources.scratch import materialize, materialize_and_clean_up


def count_links(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_load: int = 100_000
) -> DataFrame:
    """Return the output of `find_near_duplicate_components` plus `n_links`, each document's near-duplicate count.

    The count distinguishes the centre of a duplicate cluster from the end of a chain. Identical texts add no
    comparisons, but the cost is quadratic in the number of distinct texts per component, so prefer
    `find_near_duplicate_components` if you only need the clusters. `tile_load` does not affect the result.

    Null and empty texts have no links, and there is no limit on text length. Rows with a null id are dropped,
    duplicate ids keep the lexicographically greatest text, and other columns are ignored.
    """

    def compute_link_counts() -> DataFrame:
        texts = select_texts_by_id(docs)
        components = find_near_duplicate_components(texts, similarity, tile_load)
        members = _select_linked_documents(components, texts)
        unique_docs = materialize(
            members.groupBy("digest", "component_id", "load").agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        duplicate_counts = unique_docs.select(
            "digest", (F.col("copies") - 1).alias("n_links")
        )
        counts = duplicate_counts.union(
            _count_links_in_tiles(
                _assign_tiles(unique_docs, tile_load), texts, similarity, tile_load
            )
        )
        counts_by_text = materialize(
            counts.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
        )
        counts_by_doc = lookup_join(
            members, counts_by_text, ["digest"], spread_by=["doc_id"]
        ).select("doc_id", "n_links")
        return components.join(counts_by_doc, "doc_id", "left").fillna({"n_links": 0})

    return materialize_and_clean_up(docs.sparkSession, compute_link_counts)


def _select_linked_documents(components: DataFrame, texts: DataFrame) -> DataFrame:
    """Return `doc_id, component_id, load, digest` for documents in non-singleton components."""
    non_singletons = materialize(
        components.filter("doc_id != component_id").select("component_id").distinct()
    )
    members = lookup_join(
        components, non_singletons, ["component_id"], how="inner", spread_by=["doc_id"]
    )
    load = F.col("n_shingles") + LOAD_PER_DOCUMENT
    digest = F.unhex(F.sha2("text", 256))
    digests = texts.select("doc_id", digest.alias("digest"))
    return materialize(
        members.join(digests, "doc_id").select(
            "doc_id", "component_id", load.alias("load"), "digest"
        )
    )


def _assign_tiles(unique_docs: DataFrame, tile_load: int) -> DataFrame:
    """Hash-partition components with multiple distinct texts, adding the partition id `part` and count `parts`."""
    sizes = unique_docs.groupBy("component_id").agg(
        F.ceil(F.sum("load") / tile_load).alias("parts"), F.count("*").alias("texts")
    )
    part_counts = sizes.filter("texts > 1").select(
        "component_id", F.least("parts", "texts").alias("parts")
    )
    joined = lookup_join(
        unique_docs,
        materialize(part_counts),
        ["component_id"],
        how="inner",
        spread_by=["doc_id"],
    )
    return materialize(joined.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")))


def _count_links_in_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity, tile_load: int
) -> DataFrame:
    """Return `digest, n_links` per text and `other` partition, counting links to non-identical texts in it."""

    def count_tile_links(table: pa.Table) -> np.ndarray:
        part, other_part, copies = (
            table[name].to_numpy() for name in ("part", "other", "copies")
        )
        tile_texts = table["text"].combine_chunks()
        return similarity.count_links(
            tile_texts, copies, lambda i, candidates: part[candidates] == other_part[i]
        )

    def count_group_links(table: pa.Table) -> pa.Table:
        # Links never cross components, so tiles from different components that share an id can be processed together.
        table = table.sort_by("tile")
        offsets = get_run_offsets(mark_run_starts(table["tile"].to_numpy())).tolist()
        counts = [
            count_tile_links(table[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.table({"digest": table["digest"], "n_links": np.concatenate(counts)})

    num_groups = compute_group_count(
        tiles.sparkSession,
        tiles.agg(F.sum(F.col("load") * F.col("parts"))).first()[0],
        tile_load,
    )
    replicated = (
        texts.join(tiles, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn(
            "tile",
            F.least("part", "other") * F.col("parts") + F.greatest("part", "other"),
        )
        .withColumn(
            "group", F.pmod(F.hash("component_id") + F.col("tile"), F.lit(num_groups))
        )
        .select("group", "tile", "part", "other", "copies", "digest", "text")
    )
    return apply_per_group(
        replicated, count_group_links, "digest binary, n_links bigint"
    )
