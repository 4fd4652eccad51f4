"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves the columns of its input DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from answerlake.llm import jobs
from answerlake.llm.jaccard import drop_near_duplicates
from answerlake.llm.mixing import mix
from answerlake.llm.packing import pack
from answerlake.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    documents, labels = (
        jobs.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = jobs.train_quality_classifier(documents, labels)
    return docs.filter(model.score(col("text")) >= jobs.MIN_QUALITY_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate cluster.

    Documents with empty text are not clustered.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions.

    Null is treated as a separate category.
    """
    features_df = jobs.extract_mixing_features(docs, struct("*").alias("document"))
    return mix(features_df, jobs.TRAINING_MIXTURE).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning token ID chunks with their sequence and offset.

    Null text produces only the end-of-document token.
    """
    return pack(jobs.tokenize_documents(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
