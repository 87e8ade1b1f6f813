"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

The containment of an item in a document is the fraction of the item's distinct word shingles that
occur in the document. Their Jaccard similarity is near zero when the document is long, so fixed-length
sketches would miss such pairs. Instead, items are partitioned by size (Zhu et al., 2016), and each
partition gets a bottom-k MinHash long enough for its largest item. A document's sketch holds all its
hashes up to the maximum hash in the item sketches, so it grows with the document. The fraction of an
item's sketch found in the document's sketch estimates containment (Koslicki and Zabeti, 2019).

A document that meets the threshold can lack only a bounded number of an item's shingles and must
match the rest of the item's sketch, so there are no false negatives. Candidates are verified against
the actual shingles. All steps use built-in Spark functions.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carsift.functions.sql import exprs, listed, literal
from carsift.llm.corpus import drop_null_ids
from carsift.operators.joins import KeyBloomFilter, broadcast_if_small, join_lookup
from carsift.sources.folders import materialize, stored_step

_WORDS_EXPR = r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0) AS words"
# Extra hashes per sketch beyond the number a document may lack, so chance matches do not reach verification.
_MIN_SKETCH_HITS = 3
# Shingles shared by more items than this are boilerplate, used in a sketch only if there are too few others.
_COMMON_SHINGLE_ITEMS = 8


@stored_step
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return every pair of ``doc_id`` and benchmark ``item_id`` whose ``containment`` is at least ``threshold``.

    The result includes the ``shared_shingles`` and ``item_shingles`` counts. Text is tokenized into
    lowercase runs of letters and digits, so case, punctuation and line breaks are ignored. An item with
    fewer than ``shingle`` words is treated as a single shingle and must match in full.

    Null texts, texts with no words and rows with a null id never match. Duplicate rows count once,
    and rows that share a ``doc_id`` are treated as one document.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    items = (
        benchmark.filter("item_id IS NOT NULL")
        .selectExpr("item_id", _WORDS_EXPR)
        .filter("size(words) > 0")
    )
    items = items.selectExpr("*", "unhex(md5(array_join(words, ' '))) AS item")
    shingles = materialize(_item_shingles(items, shingle, threshold), "item-shingles")
    sketches = materialize(_item_sketches(shingles), "item-sketches")
    max_hashes = dict(sketches.groupBy("width").agg(F.max("hash")).collect()) or {
        shingle: 0
    }

    texts = drop_null_ids(docs).selectExpr("BIGINT(doc_id) AS doc_id", "text")
    candidates = materialize(
        _find_candidates(texts, sketches, max_hashes), "candidates"
    )
    verified = _verify_candidates(texts, candidates, shingles, list(max_hashes))
    matches = join_lookup(
        verified,
        materialize(items.select("item", "item_id").distinct(), "items"),
        ["item"],
    )
    metric_exprs = (
        "shared / size AS containment",
        "shared AS shared_shingles",
        "BIGINT(size) AS item_shingles",
    )
    return matches.selectExpr("doc_id", "item_id", *metric_exprs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``, along with rows that have a null id."""
    contaminated_ids = find_contamination(docs, benchmark, shingle, threshold).select(
        "doc_id"
    )
    return (
        drop_null_ids(docs)
        .join(broadcast_if_small(contaminated_ids), "doc_id", "left_anti")
        .to(docs.schema)
    )


def _item_shingles(items: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """Return each distinct item's shingles, their count (``size``) and how many a match may lack (``missing``)."""
    phrases = "transform(sequence(1, size(words) - width + 1), at -> array_join(slice(words, at, width), ' '))"
    return (
        items.selectExpr("item", "words", f"least(size(words), {shingle}) AS width")
        .distinct()
        .selectExpr("item", "width", f"array_distinct({phrases}) AS phrases")
        .selectExpr("item", "width", "size(phrases) AS size", "phrases")
        .selectExpr("item", "width", "size", "explode_outer(phrases) AS phrase")
        .selectExpr(
            "*", f"size - ceil({literal(float(threshold))} * size - 1e-9) AS missing"
        )
        .withColumn("hash", F.expr("xxhash64(split(phrase, ' '))"))
    )


def _item_sketches(shingles: DataFrame) -> DataFrame:
    """Build each item's bottom-k sketch, with k set by its size partition and the minimum hit count as ``needed``."""
    common_shingles = (
        shingles.groupBy("hash").count().filter(f"count > {_COMMON_SHINGLE_ITEMS}")
    )
    with_counts = join_lookup(
        shingles, materialize(common_shingles, "stock-phrases"), ["hash"], "left"
    )
    items = with_counts.groupBy(
        "item", "width", "missing", F.expr("ceil(log2(size)) AS size_class")
    ).agg(F.expr("sort_array(collect_set(struct(count, hash))).hash AS hashes"))
    # Small enough to broadcast: one row per power of two.
    sketch_lengths = items.groupBy("size_class").agg(
        F.expr(f"INT(max(missing)) + {_MIN_SKETCH_HITS} AS sketch_length")
    )
    return items.join(F.broadcast(sketch_lengths), "size_class").selectExpr(
        "item",
        "width",
        "least(size(hashes), sketch_length) - missing AS needed",
        "explode(slice(hashes, 1, sketch_length)) AS hash",
    )


def _document_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return each shingle's ``hash`` (equal to the hash of its word array) and ``phrase`` (computed only if read)."""
    names = [f"word_{i}" for i in range(width)]
    shifted = listed(
        f"slice(words, {i + 1}, greatest(size(words) - {width - 1}, 0))"
        for i in range(width)
    )
    return (
        texts.selectExpr("doc_id", _WORDS_EXPR)
        .selectExpr("doc_id", f"inline(arrays_zip({shifted})) AS ({listed(names)})")
        .selectExpr(
            "doc_id",
            f"xxhash64({listed(names)}) AS hash",
            f"concat_ws(' ', {listed(names)}) AS phrase",
        )
    )


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, max_hashes: dict[int, int]
) -> DataFrame:
    doc_sketches = [
        _document_shingles(texts, width).filter(F.col("hash") <= bound)
        for width, bound in max_hashes.items()
    ]
    hashes = reduce(DataFrame.union, doc_sketches).select("doc_id", "hash")
    hits = materialize(
        KeyBloomFilter(sketches.select("hash")).possible(hashes, "hash").distinct(),
        "hits",
    )
    hit_counts = (
        join_lookup(hits, sketches, ["hash"])
        .groupBy("doc_id", "item", "needed")
        .count()
    )
    return hit_counts.filter("count >= needed").select("doc_id", "item")


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the candidates that meet the containment threshold, with their exact ``shared`` shingle count."""
    candidate_docs = KeyBloomFilter(candidates.select("doc_id")).possible(
        texts, "doc_id"
    )
    doc_shingles = reduce(
        DataFrame.union, [_document_shingles(candidate_docs, width) for width in widths]
    )
    doc_shingles = (
        KeyBloomFilter(shingles.select("hash"))
        .possible(doc_shingles, "hash")
        .select("doc_id", "phrase")
        .distinct()
    )
    shared = join_lookup(candidates, shingles, ["item"]).join(
        doc_shingles, ["doc_id", "phrase"], "left_semi"
    )
    shared_counts = shared.groupBy("doc_id", "item", "size", "missing").agg(
        *exprs("count(*) AS shared")
    )
    return shared_counts.filter("shared >= size - missing")
