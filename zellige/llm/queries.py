"""Queries that run each operator on the full tables in a data directory, with production settings.

The directory holds `documents`, `labels` (`doc_id`, `quality`, `toxic`) and `pages` as Parquet. To keep
results compact, most queries return sizes and checksums instead of texts or token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zellige.errors import ConfigurationError
from zellige.llm.documents import sample_labelled_documents, select_texts_by_id
from zellige.llm.exact_dedup import DigestIndex
from zellige.llm.html_extraction import extract_articles
from zellige.llm.near_duplicates import find_near_duplicate_components
from zellige.llm.packing import tokenize_into_chunks, pack_chunks
from zellige.llm.piece_encoding import decode_documents, encode_documents
from zellige.llm.quality import apply_quality_rules, learn_quality_rules
from zellige.llm.repeats import split_duplicate_spans
from zellige.llm.sharding import assign_shards
from zellige.llm.toxicity import MAX_TOXIC_EXAMPLES, ToxicityModel, train_toxicity_model
from zellige.llm.warc import PAGE_ID_HEADER, archive_pages, read_warc
from zellige.operators.joins import lookup_join
from zellige.sources.scratch import new_scratch_path, materialize
from zellige.sources.tables import TableFolder

NUM_SHARDS = 40


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index and report which document is kept for each distinct text."""
    return DigestIndex(spark, new_scratch_path(spark, "digests")).add(
        _read_documents(spark, data_dir)
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    scored = build_toxicity_model(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum. Shards are balanced by row count."""
    docs = _read_documents(spark, data_dir)
    doc_stats = select_texts_by_id(docs).selectExpr(
        "doc_id", "length(text) + 16L AS size", "crc32(text) AS text_crc32"
    )
    return doc_stats.join(assign_shards(docs, NUM_SHARDS), "doc_id").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into sequences of 2,048 tokens."""
    return build_packing_plan(_read_documents(spark, data_dir))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and the text decoded from them."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model")
    decoded = decode_documents(
        encode_documents(_read_documents(spark, data_dir), model_path), model_path
    )
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", "text"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the learned rule that rejects it, if any."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    rules = learn_quality_rules(docs, _read_training_labels(spark, data_dir, "quality"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    articles = extract_articles(TableFolder(spark, data_dir).read("pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate spans of at least 100 bytes, and a digest of the rest."""
    return split_duplicate_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to a new directory, read them back, and report each payload's size and digest."""
    path = new_scratch_path(spark, "archives")
    archive_pages(TableFolder(spark, data_dir).read("pages"), path)

    def read_records(record_type: str, *columns: str) -> DataFrame:
        df = read_warc(
            spark,
            path,
            ["record_type", "headers", *columns],
            where=F.col("record_type") == record_type,
        )
        return df.select(
            F.col("headers")[PAGE_ID_HEADER].cast("bigint").alias("page_id"),
            "record_type",
            *columns,
        )

    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    responses = materialize(
        read_records("response", "record_id", "payload")
        .withColumns(payload_cols)
        .drop("payload")
    )
    revisits = materialize(
        read_records("revisit", "refers_to").withColumnRenamed("refers_to", "record_id")
    )
    originals = responses.select(
        "record_id", *payload_cols, F.col("page_id").alias("refers_to")
    )
    all_records = responses.unionByName(
        lookup_join(revisits, originals, ["record_id"]), allowMissingColumns=True
    )
    return all_records.select("page_id", *payload_cols, "record_type", "refers_to")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 5-word shingles and Jaccard similarity of at least 0.8."""
    return find_near_duplicate_components(_read_documents(spark, data_dir))


def build_toxicity_model(
    spark: SparkSession, data_dir: str, max_toxic: int = MAX_TOXIC_EXAMPLES
) -> ToxicityModel:
    """Train a model on up to `max_toxic` documents labelled toxic against all documents, excluding the holdout set.

    Non-toxic labels are used only to estimate the class prior.
    """
    docs = (
        _read_documents(spark, data_dir).select("doc_id", "text").filter(~is_held_out())
    )
    labels = _read_training_labels(spark, data_dir, "toxic")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return train_toxicity_model(
        sample_labelled_documents(docs, labels.filter("toxic = 1"), max_toxic),
        docs,
        prior,
        max_toxic,
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in a packed sequence, with a checksum instead of its token ids."""
    chunks = tokenize_into_chunks(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are never used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, falling back to the TOKENIZER_DIR environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read("documents")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        TableFolder(spark, data_dir)
        .read("labels")
        .select("doc_id", label_col)
        .dropna()
        .filter(~is_held_out())
    )
