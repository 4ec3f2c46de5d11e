"""Queries that apply the corpus operators to the ``documents``, ``embeddings`` and ``pages`` tables in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfare.llm import (
    bpe,
    jaccard,
    language,
    licenses,
    mixing,
    neighbours,
    sharding,
    warc,
)
from windfare.llm.expressions import to_utf8_bytes
from windfare.llm.frames import materialize
from windfare.session import new_scratch_dir

# Target mixture weights for upweighted and downweighted sources. All other sources have weight 1.
SOURCE_WEIGHTS = {"src0": 0.25, "src1": 8, "src2": 4, "src3": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch in which each source's fraction of the bytes follows ``SOURCE_WEIGHTS``."""
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, other_weight=1
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents marked ``held_out`` are excluded from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)
    )
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = language.train_language_model(docs_df.filter("NOT held_out"))
    return language.identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth vector."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors_df, k=20), vectors_df.filter("vec_id % 20 = 0")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch directory and return the records read back."""
    archive_dir = new_scratch_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records_df = warc.read_archives(spark, archive_dir)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    decoded_df = bpe.round_trip(
        read_table(spark, data_dir, "documents"), bpe.Tokenizer.from_file()
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return decoded_df.select("doc_id", "n_tokens", *digests)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard.find_similarity_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, manual review flag and supporting notices."""
    scanned_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", "licenses", "needs_review", "notices")


def sharded_documents(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Shard documents by id, returning each one's shard, slot and shard assignment after adding one more shard.

    ``size`` is the text length in bytes plus one for the separator. Null text has zero bytes and a checksum of 0.
    """
    text_bytes = to_utf8_bytes("text")
    text_stats = (F.length(text_bytes).cast("long") + 1).alias("size"), F.crc32(
        text_bytes
    ).alias("text_crc32")
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", *text_stats, F.lit("key").alias("law")
    )
    return sharding.assign_shards(docs_df, num_shards).withColumn(
        "grown_shard", sharding.select_shard("doc_id", num_shards + 1)
    )
