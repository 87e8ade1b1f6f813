"""Queries that run each corpus operator on its full table and return results that are easy to compare across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.llm.bit_sliced_search import build_index, quantise, search
from carsift.llm.corpus import held_out, load_table
from carsift.llm.decontamination import find_contamination
from carsift.llm.language_id import identify_languages, train_language_model
from carsift.llm.line_dedup import remove_duplicate_lines
from carsift.llm.packing import pack_pieces
from carsift.llm.pii import replace_personal_data
from carsift.llm.simhash import near_duplicate_groups
from carsift.llm.substring_dedup import remove_repeated_passages
from carsift.llm.suffix_dedup import remove_repeated_strings
from carsift.llm.suffix_tree_model import score_texts, train_suffix_tree
from carsift.llm.tokenization import default_tokenizer_path, tokenize_pieces

SURROGATE_KEY_SETTING = "spark.carsift.surrogateSecret"
# This key is public: it makes trial runs reproducible but provides no security.
_TRIAL_KEY = "carsift trial key"

_REMOVED = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a hash of the remaining words."""
    deduplicated = remove_repeated_passages(
        load_table(spark, data_dir, "documents"), window=20
    )
    normalised_text_expr = r"trim(regexp_replace(text, r'\s\s+|[\t-\r]', ' '))"
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        _REMOVED,
        f"sha2({normalised_text_expr}, 256) AS kept_sha256",
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates in every document. Set ``spark.carsift.surrogateSecret`` in production."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _TRIAL_KEY).encode()
    rewritten = replace_personal_data(load_table(spark, data_dir, "documents"), key)
    return rewritten.selectExpr(
        "doc_id", "text", "BIGINT(size(replaced)) AS n_replaced", "replaced"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's 5-word shingles."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, shingle=5, threshold=0.8)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantised inner product, excluding self-matches."""
    vectors = quantise(load_table(spark, data_dir, "embeddings"), scale=1024)
    return search(build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its near-duplicate group (Hamming distance up to 4)."""
    groups = near_duplicate_groups(
        load_table(spark, data_dir, "documents"), shingle=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained on two thirds of the corpus."""
    docs = load_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out(3)))
    )
    return predictions.select(
        "doc_id", held_out(3).alias("held_out"), "lang_pred", "score"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_pieces(
        load_table(spark, data_dir, "documents"),
        default_tokenizer_path(),
        capacity=2048,
        end_id=0,
    )
    return pack_pieces(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), capacity=2048
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree trained on four fifths of the corpus."""
    docs = load_table(spark, data_dir, "documents")
    model = train_suffix_tree(docs.filter(~held_out(5)))
    extra_columns = {
        "held_out": held_out(5),
        "train_tokens": F.lit(model.train_tokens).cast("bigint"),
    }
    scores = score_texts(docs, model).withColumns(extra_columns)
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from every document."""
    return remove_duplicate_lines(
        load_table(spark, data_dir, "documents").select("doc_id", "text"), max_edits=2
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 400-byte substrings and return each document's removed byte count and a hash of the remaining bytes."""
    deduplicated = remove_repeated_strings(
        load_table(spark, data_dir, "documents"), threshold=400
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        _REMOVED,
        "BIGINT(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
