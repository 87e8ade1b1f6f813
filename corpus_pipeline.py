"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.llm.cli import main
from carsift.llm.corpus import load_table
from carsift.llm.decontamination import drop_contaminated
from carsift.llm.language_id import filter_known_languages, train_language_model
from carsift.llm.line_dedup import drop_duplicate_lines
from carsift.llm.packing import pack_pieces
from carsift.llm.simhash import drop_near_duplicates
from carsift.llm.tokenization import default_tokenizer_path, tokenize_pieces
from carsift.sources.folders import materialize, short_lived_shuffles


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the ``lang`` column.

    A document's own ``lang`` may be null and is left unchanged.
    """
    return filter_known_languages(docs, train_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents that become empty."""
    deduped_df = drop_duplicate_lines(docs, max_edits=2)
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of SimHash fingerprints within Hamming distance 4."""
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's 5-word shingles."""
    return drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark"), shingle=5, threshold=0.8
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each piece a position in a 2,048-token sequence."""
    return pack_pieces(
        tokenize_pieces(docs, default_tokenizer_path(), capacity=2048), capacity=2048
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    with short_lived_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
