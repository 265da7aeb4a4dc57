"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory. Its
result is written to Parquet and read back, so losing an executor only recomputes part of one
stage, and each stage's output can be inspected.

Every stage processes texts without truncation and returns empty output for empty input. All but
the last preserve their input columns, regardless of name. Run the pipeline with
``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.llm.lines import deduplicate_lines
from loamline.llm.mixing import resample_documents
from loamline.llm.quality import filter_by_quality
from loamline.llm.simhash import drop_near_duplicates
from loamline.llm.tokens import pack_sequences
from loamline.operators.tables import new_output_dir

# Assigned round-robin to the sources, sorted by name.
DEFAULT_SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the certified thresholds for their language.

    Null and empty texts are dropped as too short. A null language is treated as a separate
    language, a signal equal to its threshold passes, and duplicate rows get the same result.
    """
    return filter_by_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines seen earlier in the corpus, and drop documents that lose all their lines.

    Null and blank texts have no lines and are unchanged. Null ids sort first. Duplicate rows count
    as one document and are all kept. ``n_chars`` is set to the length of the remaining text.
    """
    # Nest the input columns in a struct to avoid column name collisions.
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned = deduplicate_lines(docs.select("doc_id", "text", passthrough))

    all_lines_removed = (F.col("n_lines") > 0) & (
        F.size("removed_lines") == F.col("n_lines")
    )
    return (
        cleaned.filter(~all_lines_removed)
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group.

    Null and blank texts form a single group. Null ids sort first, ties on id are broken by text
    hash, and at most one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) each source's documents to match its weight.

    Null and blank texts have no words and are dropped. A null source sorts last, ties between
    sources go to the name that sorts first, and duplicate rows count as separate documents. A
    ``shard`` column is appended, identifying the shard whose quota each copy counts towards.
    """
    return resample_documents(docs, DEFAULT_SOURCE_WEIGHTS)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed training sequences, with token ids and their checksum.

    A null or empty text yields only the end token, and long texts are split. Duplicate rows and
    rows that share an id (including null) are each packed under their own ``row_id``. Sequences
    never span shards of the mix, so each shard can be used for training independently.
    """
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    shard_col = "shard" if "shard" in docs.columns else None
    segments = pack_sequences(docs, tokenizer_path, shard=shard_col)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, one output directory each, and return the final output."""
    output_dir = output_dir or new_output_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare documents for training.")
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, arguments.data_dir, arguments.output_dir)
