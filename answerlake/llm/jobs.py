"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from answerlake.llm.frames import materialize_lookup_table
from answerlake.llm.jaccard import JaccardJoin
from answerlake.llm.language_model import fit_language_model
from answerlake.llm.mixing import Mixture, count_words, mix, classify_topic
from answerlake.llm.neighbours import HilbertKnnSearch
from answerlake.llm.packing import pack, tokenize_pieces
from answerlake.llm.quality import QualityModel, fit_quality_model
from answerlake.llm.sharding import interleave_shards
from answerlake.llm.warc import read_records, write_archives
from answerlake.storage import new_folder_location

# Minimum predicted probability to pass. Favours recall: dropping good text is the costlier error.
MIN_QUALITY_SCORE = 0.3

# Sample half of the tokens, downweighting large groups most by source and least by topic.
TRAINING_MIXTURE = Mixture(
    {"topic": 0.9, "lang": 0.7, "source": 0.5}, token_fraction=0.5
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(n_buckets: int) -> Column:
    """Flag one of ``n_buckets`` hash buckets of ``doc_id`` as held out. Null ids never are."""
    return (crc32(col("doc_id").cast("string")) % n_buckets).eqNullSafe(0)


def train_quality_classifier(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the classifier on documents with a ``quality`` label, after deduplicating the labels."""
    valid_labels = materialize_lookup_table(
        labels.select("doc_id", "quality").dropna().distinct()
    )
    return fit_quality_model(
        documents.select("doc_id", "text").join(valid_labels, "doc_id")
    )


def extract_mixing_features(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, the ``TRAINING_MIXTURE`` dimensions, ``n_tokens`` and extra columns."""
    text = col("text")
    derived_columns = [
        classify_topic(text).alias("topic"),
        count_words(text).alias("n_tokens"),
    ]
    return documents.select(
        "doc_id", "source", "lang", *derived_columns, *extra_columns
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces for sequence packing, each with a checksum of its token ids.

    Defaults to the byte-level BPE tokenizer in ``$TOKENIZER_DIR``.
    """
    if tokenizer_file is None:
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    checksum = crc32("ids").alias("ids_crc32")
    return tokenize_pieces(documents, tokenizer_file).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "loss_tokens", "ids"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``TRAINING_MIXTURE`` sample with categories, token counts and sampling rates."""
    return mix(
        extract_mixing_features(read_table(spark, data_dir, "documents")),
        TRAINING_MIXTURE,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out 20% of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_classifier(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out(5))
    )
    scored = documents.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        model.score(col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, *, n_shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, stratified by source.

    ``size`` is the text length in bytes plus a separator. The balancing strategy, ``law``, is
    'rows': shards are balanced by row count regardless of text size. Adding a shard moves every
    shard boundary, so ``grown_shard`` is always null.
    """
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        "source",
    )
    return interleave_shards(manifest, n_shards, keys=["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 90% of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~is_held_out(10)))
    return model.score(documents).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, query_every: int = 50
) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return HilbertKnnSearch().nearest(
        vectors, vectors.filter(col("vec_id") % query_every == 0)
    )


def archive_pages(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back, verify and list the records.

    ``target`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    target = target or new_folder_location(spark, "warc")
    index = write_archives(read_table(spark, data_dir, "pages"), target)
    return read_records(index, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences and return the position of each piece."""
    pieces = tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )
    return pack(pieces.drop("ids")).drop("loss_tokens")
