"""Remove exact and near-duplicate lines with a partition-based edit-distance join (Li et al., 2011).

Each line is split into ``max_edits + 1`` segments, so any near duplicate contains one of them
unchanged at a nearby position. Segments are indexed by line length and segment number. For each
compatible length, a line probes the index with the few substrings that could match a segment.
Candidate pairs are verified with a banded bit-parallel edit distance.

Exact duplicates are removed first, and only hashes are shuffled until a line has a candidate match.
All steps use built-in Spark functions.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carsift.functions.sql import exprs, listed, quoted
from carsift.llm.corpus import drop_null_ids
from carsift.llm.edit_distance import (
    banded_distance,
    bigram_parities,
    common_prefix_length,
)
from carsift.operators.joins import KeyBloomFilter, broadcast_if_small, join_lookup
from carsift.session import get_shuffle_partitions
from carsift.sources.folders import materialize, materialize_with_metrics, stored_step

_LINES = r"split(text, '\n')"
_RESULTS = ("n_lines", "n_repeated", "n_similar")
# Finer keys are used only if they leave at most this fraction of the hot keys' comparisons.
_WORTHWHILE_SHARE = 0.5
_BUCKETS_PER_PART = 8
_SHORT_REST = 40


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, bucket_size: int = 256
) -> DataFrame:
    """Remove every line that equals an earlier line in the corpus or is within ``max_edits`` of one.

    Text is split on line feeds. Lines are ordered by ``doc_id``, then line number, and are compared
    against the original input. Lines shorter than ``min_length`` characters match only exact
    duplicates, and blank lines are always kept. If more than ``bucket_size`` lines share a segment,
    their bucket is split further, which does not affect the result.

    Returns ``docs`` with the deduplicated ``text`` and counts of non-blank lines (``n_lines``),
    removed exact duplicates (``n_repeated``) and removed near duplicates (``n_similar``).
    Existing columns with these names are replaced.

    Null text stays null and has no lines. Rows with a null id are dropped. Duplicate rows are
    treated as one document, and each gets that document's result.
    """
    input_df = docs.drop(*_RESULTS)
    return _deduplicate_lines(input_df, max_edits, min_length, bucket_size).select(
        *_original_columns(input_df), *_RESULTS
    )


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, bucket_size: int = 256
) -> DataFrame:
    """Like ``remove_duplicate_lines``, but return only the input columns and drop documents that lose every line."""
    deduplicated = _deduplicate_lines(docs, max_edits, min_length, bucket_size)
    return deduplicated.filter("NOT emptied").select(*_original_columns(docs))


def _deduplicate_lines(
    docs: DataFrame, max_edits: int, min_length: int, bucket_size: int
) -> DataFrame:
    if max_edits < 0:
        raise ValueError("The number of edits cannot be negative.")
    texts = drop_null_ids(docs).selectExpr(
        "BIGINT(doc_id) AS doc_id", "text", "struct(* EXCEPT (text)) AS others"
    )
    classified = _judge_lines(
        texts.select("doc_id", "text"), max_edits, min_length, bucket_size
    )
    blanks = f"filter(transform(lines, (line, no) -> IF({_is_non_blank('line')}, NULL, no)), no -> no IS NOT NULL)"
    return (
        texts.join(classified, "doc_id", "left")
        .withColumns({"lines": F.expr(_LINES), "kept": F.expr("nvl(kept, array())")})
        .selectExpr(
            "*",
            f"{blanks} AS blanks",
            f"size(kept) = 0 AND nvl({_is_non_blank('text')}, false) AS emptied",
        )
        .selectExpr(
            "* EXCEPT (text)",
            r"array_join(transform(sort_array(concat(kept, blanks)), no -> get(lines, no)), '\n') AS text",
            "BIGINT(nvl(array_size(lines) - array_size(blanks), 0)) AS n_lines",
            "nvl(similar, 0) AS n_similar",
        )
        .selectExpr("*", "n_lines - size(kept) - n_similar AS n_repeated")
    )


def _original_columns(docs: DataFrame) -> list[str]:
    return [
        "text" if name == "text" else f"others.{quoted(name)}" for name in docs.columns
    ]


def _is_non_blank(line: str) -> str:
    return rf"(ascii({line}) > 32 OR {line} RLIKE r'\S')"


def _with_fixed_width_text(rows: DataFrame) -> DataFrame:
    """Add the length of ``rest`` (``size``) and its UTF-32 encoding (``wide``) for constant-time character access."""
    encoded = rows.selectExpr("*", "encode(make_valid_utf8(rest), 'UTF-32') AS wide")
    return encoded.selectExpr("*", "shiftright(length(wide), 2) AS size")


class _Probes:
    """Builds SQL for the probe substrings of ``rest``, as prepared by ``_with_fixed_width_text``.

    Each slot holds a gap (how much shorter the other string is), the target segment number, and that
    segment's shift. If two strings are similar, some segment ``n`` is unchanged with at most ``n``
    edits before it and the remaining edits after it, which bounds the shift from both ends. Slots
    with no gap or shift are the string's own segments and form the index.
    """

    def __init__(self, max_edits: int):
        self._segments = max_edits + 1
        self._slots = [
            (gap, segment, shift)
            for gap in range(self._segments)
            for segment in range(self._segments)
            for shift in range(-segment, segment + 1)
            if abs(gap - shift) <= max_edits - segment
        ]
        self.gap, self._number, self._shift = (
            f"array({listed(map(str, field))})[slot]" for field in zip(*self._slots)
        )
        self.is_index = f"({self.gap} = 0 AND {self._shift} = 0)"

    def keys(self, seed: str) -> str:
        """Return SQL for an array with one join key per slot, hashing the target index and the probe substring."""
        hashes = []
        for gap, segment, shift in self._slots:
            start, end = self._bounds(gap, segment, shift)
            substring = f"substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
            hashes.append(f"xxhash64({seed}, size - {gap}, {segment}, {substring})")
        return f"array({listed(hashes)})"

    def remainder(self) -> str:
        """Return SQL for ``rest`` without the substring selected by the ``slot`` column."""
        start, end = self._bounds(self.gap, self._number, self._shift)
        return f"concat(left(rest, {start}), substr(rest, {end} + 1))"

    def _bounds(self, gap, segment, shift) -> list[str]:
        return [
            f"INT(BIGINT(size - {gap}) * ({segment} + {end}) DIV {self._segments} + {shift})"
            for end in (0, 1)
        ]


@stored_step
def _judge_lines(
    texts: DataFrame, max_edits: int, min_length: int, bucket_size: int
) -> DataFrame:
    """Return each document's retained line numbers (``kept``) and near-duplicate count (``similar``)."""
    probes = _Probes(max_edits)
    lines = texts.selectExpr("doc_id", f"posexplode({_LINES}) AS (no, rest)").filter(
        _is_non_blank("rest")
    )
    hashed = _with_fixed_width_text(lines).selectExpr(
        "xxhash64(rest) AS digest",
        "xxhash64(1, rest) AS second_digest",
        f"struct(doc_id, no, IF(size < {min_length}, NULL, {probes.keys('0L')}) AS keys) AS line",
    )
    distinct_lines = (
        hashed.groupBy("digest", "second_digest")
        .agg(F.min("line").alias("line"))
        .select("line.*")
    )
    distinct_lines = materialize(distinct_lines, "first-lines")

    candidates = materialize(
        _find_candidate_lines(texts, distinct_lines, probes), "meeting-lines"
    )
    entries = _split_hot_keys(
        candidates.selectExpr("place", "sketch", "line AS rest", "inline(hits)"),
        probes,
        bucket_size,
    )
    near_duplicates = _find_near_duplicate_lines(
        entries, candidates, max_edits, bucket_size
    )
    flagged = distinct_lines.selectExpr("doc_id", "no AS first", "NULL AS near")
    flagged = flagged.union(
        near_duplicates.selectExpr("place.doc_id", "NULL", "place.no")
    )
    line_numbers = flagged.groupBy("doc_id").agg(
        *exprs("collect_list(first) AS firsts", "collect_set(near) AS near")
    )
    return line_numbers.selectExpr(
        "doc_id", "array_except(firsts, near) AS kept", "BIGINT(size(near)) AS similar"
    )


def _filter_shared_keys(entries: DataFrame) -> DataFrame:
    """Keep entries whose key has several entries, at least one of them indexed, and add their count as ``crowd``."""
    key_counts = entries.groupBy("key").agg(
        *exprs("count(*) AS crowd", "any(indexed) AS indexed")
    )
    key_counts = materialize(
        key_counts.filter("crowd > 1 AND indexed").select("key", "crowd"), "crowds"
    )
    return join_lookup(
        KeyBloomFilter(key_counts.select("key")).possible(entries, "key"),
        key_counts,
        ["key"],
    )


def _find_candidate_lines(
    texts: DataFrame, distinct_lines: DataFrame, probes: _Probes
) -> DataFrame:
    """Return each candidate ``line`` with its position (``place``), ``sketch`` and matching keys (``hits``)."""
    keys = distinct_lines.selectExpr("doc_id", "no", "posexplode(keys) AS (slot, key)")
    hits = _filter_shared_keys(
        keys.withColumn("indexed", F.expr(probes.is_index))
    ).repartition("doc_id")
    line_hits = hits.groupBy("doc_id", "no").agg(
        F.expr("collect_list(struct(key, slot, indexed, crowd)) AS hits")
    )
    doc_hits = materialize(
        line_hits.groupBy("doc_id").agg(
            F.expr("collect_list(struct(no, hits)) AS wanted")
        ),
        "wanted",
    )
    return (
        KeyBloomFilter(doc_hits.select("doc_id"))
        .possible(texts, "doc_id")
        .repartition(get_shuffle_partitions(texts.sparkSession), "doc_id")
        .join(doc_hits, "doc_id")
        .selectExpr("doc_id", "wanted", f"explode(array({_LINES})) AS lines")
        .selectExpr(
            "doc_id",
            "inline(transform(wanted, w -> struct(w.no, w.hits, get(lines, w.no) AS line)))",
        )
        .selectExpr(
            "struct(doc_id, no) AS place",
            "line",
            f"{bigram_parities('line')} AS sketch",
            "hits",
        )
    )


def _split_hot_keys(entries: DataFrame, probes: _Probes, bucket_size: int) -> DataFrame:
    """Repeatedly split hot keys into finer keys while doing so saves enough comparisons."""
    is_hot_key = f"crowd > {bucket_size}"
    metrics = (
        f"nvl(sum(IF({is_hot_key}, crowd, 0D)), 0)",
        "nvl(sum(DOUBLE(crowd)), 0)",
    )
    entries = entries.withColumn("rest", F.expr(f"IF({is_hot_key}, rest, NULL)"))
    entries, hot_comparisons, _ = materialize_with_metrics(entries, "entries", *metrics)
    small_buckets = []
    while hot_comparisons:
        small_buckets.append(entries.filter(f"NOT {is_hot_key}"))
        entries = _strip_shared_text(entries.filter(is_hot_key), probes)
        refined, remaining, total = materialize_with_metrics(
            _finer_keys(entries, probes), "entries", *metrics
        )
        if total > _WORTHWHILE_SHARE * hot_comparisons:
            break
        entries, hot_comparisons = refined, remaining
    return reduce(DataFrame.unionByName, small_buckets, entries)


def _strip_shared_text(entries: DataFrame, probes: _Probes) -> DataFrame:
    """Remove the key's segment from ``rest``, then the prefix and suffix common to all of the key's entries.

    Near duplicates remain near duplicates. A group's common prefix is that of its lexicographic min and max.
    """
    remainders = (
        entries.withColumn("size", F.length("rest"))
        .withColumn("rest", F.expr(probes.remainder()))
        .drop("size")
    )
    prefix, suffix = (
        common_prefix_length(f"min({text})", f"max({text})")
        for text in ("rest", "reverse(rest)")
    )
    affixes = remainders.groupBy("key").agg(
        *exprs(
            f"{prefix} AS head", f"{suffix} AS tail", "min(length(rest)) AS shortest"
        )
    )
    affixes = affixes.selectExpr("key", "head", "least(tail, shortest - head) AS tail")
    joined = join_lookup(remainders, materialize(affixes, "common-ends"), ["key"])
    return joined.withColumn(
        "rest", F.expr("substr(rest, head + 1, length(rest) - head - tail)")
    ).drop("head", "tail")


def _finer_keys(entries: DataFrame, probes: _Probes) -> DataFrame:
    return _filter_shared_keys(
        _with_fixed_width_text(entries.withColumn("gap", F.expr(probes.gap)))
        .selectExpr(
            "* EXCEPT (key, slot, crowd)",
            f"posexplode({probes.keys('key')}) AS (slot, key)",
        )
        .filter(f"{probes.gap} = gap")
        .withColumn("indexed", F.expr(f"indexed AND {probes.is_index}"))
        .drop("gap", "size", "wide")
    )


def _find_near_duplicate_lines(
    entries: DataFrame, lines: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame:
    """Return the position (``place``) of every near duplicate of an earlier line.

    One match is enough, so each line is first compared only with its earliest candidate, which resolves
    nearly all lines in a dense cluster. Only unmatched lines are then compared with all their candidates.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        texts = lines.select("place", "line")
        num_partitions = get_shuffle_partitions(lines.sparkSession)
        joined = (
            pairs.join(texts.toDF("host", "host_line"), "host")
            .repartition(num_partitions, "place")
            .join(texts, "place")
        )
        distance = banded_distance("line", "host_line", max_edits)
        return joined.selectExpr("place", f"{distance} <= {max_edits} AS close")

    earliest = (
        _find_candidate_pairs(entries, entries, max_edits, bucket_size)
        .groupBy("place")
        .agg(F.min("host").alias("host"))
    )
    first_pass = materialize(verify_pairs(earliest), "tried")
    unmatched = entries.join(
        broadcast_if_small(first_pass.filter("NOT close")), "place", "left_semi"
    )
    second_pass = materialize(
        verify_pairs(
            _find_candidate_pairs(unmatched, entries, max_edits, bucket_size).distinct()
        ),
        "retried",
    )
    return first_pass.union(second_pass).filter("close")


def _find_candidate_pairs(
    queries: DataFrame, entries: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame:
    """Pair each query line (``place``) with the earlier lines (``host``) that share its key and pass two cheap filters.

    The filters compare line sketches and the short remainders of lines that share a template. Keys that
    are still hot are salted into parts of bounded size, and each query row is replicated to every part.
    """
    num_salts = f"ceil(crowd / {_BUCKETS_PER_PART * bucket_size})"
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    columns = (
        "key",
        "place",
        "indexed",
        "sketch",
        f"IF(length(rest) <= {_SHORT_REST}, rest, NULL) AS rest",
    )
    replicated = queries.selectExpr(
        *columns, f"explode(sequence(0, {num_salts} - 1)) AS part"
    ).repartition(num_partitions, "key", "part")
    salted = entries.selectExpr(*columns, f"pmod(xxhash64(place), {num_salts})")
    salted = salted.toDF(
        "key", "host", "host_indexed", "host_sketch", "host_rest", "part"
    )
    is_candidate = f"bit_count(sketch ^ host_sketch) <= {4 * max_edits} AND (indexed OR host_indexed) AND host < place"
    pairs = replicated.join(salted, ["key", "part"])
    return pairs.filter(
        f"{is_candidate} AND nvl(levenshtein(rest, host_rest), 0) <= {max_edits}"
    ).select("place", "host")
