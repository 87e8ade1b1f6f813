"""Check that distributed suffix tree scores match a dictionary-based reference implementation."""

import math
import pickle
import random
import subprocess
import sys
from collections import Counter, defaultdict

import pytest

from carsift.llm import suffix_tree_model
from carsift.llm.exchange import read_shards
from carsift.llm.queries import suffix_tree_scores
from carsift.llm.suffix_tree_model import score_texts, train_suffix_tree
from carsift.sources.folders import (
    list_names,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_shuffled_ids,
    random_text,
    encode_utf8,
)


class ReferenceSuffixTree:
    def __init__(self, texts, depth, min_count):
        self.depth = depth
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.counts[context[start:]][token] += 1
        self.totals = Counter(
            {
                context: token_counts.total()
                for context, token_counts in self.counts.items()
            }
        )
        frequent = [
            context
            for context, total in self.totals.items()
            if context and total >= min_count
        ]
        divergent = [
            context for context in frequent if self.divergence(context) >= 0.01
        ]
        self.retained = {
            (),
            *(
                context[start:]
                for context in divergent
                for start in range(len(context))
            ),
        }
        self.pruned = set(frequent) - self.retained

    def events(self, text):
        tokens = (None, *encode_utf8(text).lower().split(), None)
        return [
            (tokens[max(i - self.depth, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, context, token, held_out=0):
        token_counts = self.counts[context]
        total = self.totals[context] - held_out
        if not context:
            return (token_counts[token] - held_out + 0.5) / (
                total + 0.5 * (len(token_counts) + 1)
            )
        weight = 4 * len(token_counts)
        return (
            token_counts[token]
            - held_out
            + weight * self.chance(context[1:], token, held_out)
        ) / (total + weight)

    def divergence(self, context):
        ratios = {
            t: self.chance(context, t, 1) / self.chance(context[1:], t, 1)
            for t in self.counts[context]
        }
        return (
            sum(n * math.log(ratios[t]) for t, n in self.counts[context].items())
            / self.totals[context]
        )

    def scores(self, text):
        events = self.events(text)
        states = [
            next(c[i:] for i in range(len(c) + 1) if c[i:] in self.retained)
            for c, _ in events
        ]
        base_score = sum(math.log10(self.chance((), token)) for _, token in events)
        score = sum(
            math.log10(self.chance(state, token))
            for state, (_, token) in zip(states, events)
        )
        known_count = sum(self.counts[()][token] > 0 for _, token in events)
        return pytest.approx(
            (len(events), known_count, base_score, score), abs=len(events) / 2**32
        )


@pytest.mark.usefixtures("tiny_shards")
@pytest.mark.parametrize(
    "depth, options",
    [(1, {}), (3, {}), (3, {"hot_share": 0.002}), (3, {"hot_share": 1})],
)
def test_scores_match_reference_model(spark, depth, options):
    rng = random.Random(depth)
    phrases = [random_text(rng, rng.randint(1, 5), 12) for _ in range(25)]
    texts = [
        " ".join(
            rng.choice([*phrases, random_text(rng, 2)])
            for _ in range(rng.randrange(40))
        )
        for _ in range(150)
    ]
    uninformative_text = " ".join(f"any once{i}" for i in range(20))
    train_texts = [
        *texts[:100],
        *EDGE_CASE_TEXTS,
        uninformative_text,
        "la " * 300,
        random_text(rng, 20_000, 40),
    ]
    model = train_suffix_tree(
        documents(spark, assign_shuffled_ids(train_texts)), max_depth=depth, **options
    )
    reference = ReferenceSuffixTree(train_texts, depth, 5)
    rows = assign_shuffled_ids([*train_texts, *texts[100:], "NEVER seen La LA"])
    actual = {
        doc_id: tuple(scores)
        for doc_id, *scores in score_texts(documents(spark, rows), model).collect()
    }
    assert actual == {doc_id: reference.scores(text) for doc_id, text in rows}
    assert model.retained_contexts == len(reference.retained) - 1
    assert reference.pruned and max(map(len, reference.retained)) == depth


def test_learns_rare_passage_in_large_corpus(spark):
    passage = random_text(random.Random(0), 30)
    train_texts = [passage, passage, *["la " * 100_000] * 21]
    model = train_suffix_tree(
        documents(spark, assign_shuffled_ids(train_texts)), max_depth=1, min_count=2
    )
    [(_, *scores)] = score_texts(documents(spark, [(1, passage)]), model).collect()
    assert tuple(scores) == ReferenceSuffixTree(train_texts, 1, 2).scores(passage)


def test_scoring_handles_untrained_model_and_duplicate_rows(spark):
    model = train_suffix_tree(documents(spark, [(None, "no id")]))
    scored_df = score_texts(
        documents(spark, [(1, "a b"), (1, "a b"), (2, None), (None, "c")]), model
    )
    assert model.train_tokens == 0 and sorted(scored_df.collect()) == [
        (1, 6, 0, 0, 0),
        (2, 1, 0, 0, 0),
    ]


def test_contexts_improve_scores_on_held_out_documents(spark, tables):
    held_out = suffix_tree_scores(spark, tables).filter("held_out").collect()
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)


def test_each_pass_materializes_partial_scores_and_similar_words_do_not_collide(
    spark, monkeypatch
):
    materialized = defaultdict(list)

    def materialize_spy(df, label):
        materialized[label].append(materialize(df, label))
        return materialized[label][-1]

    # Synthetic words of each length that differ in a single byte.
    words = [
        "a" * pos + char + "a" * (length - pos)
        for length in range(30)
        for pos in range(length + 1)
        for char in "b\0"
    ]
    texts = [" ".join(words)] * 5
    monkeypatch.setattr(suffix_tree_model, "materialize", materialize_spy)
    model = train_suffix_tree(
        documents(spark, assign_shuffled_ids(texts)), max_depth=1, hot_share=1
    )
    [(_, *scores)] = score_texts(documents(spark, [(1, texts[0])]), model).collect()
    assert tuple(scores) == ReferenceSuffixTree(texts, 1, 5).scores(texts[0])
    tokens_per_pass = [df.first().n_tokens for df in materialized["partial-scores"]]
    assert sum(tokens_per_pass) == len(words) + 1 and max(tokens_per_pass) < 0.6 * len(
        words
    )
    assert len(materialized["context-branches"]) == len(tokens_per_pass)


def test_token_seen_in_branch_is_shuffled_once_and_encoded_text_is_cleaned_up(
    spark, monkeypatch
):
    text = random_text(random.Random(0), 2000)
    shuffled_counts = []
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def map_in_arrow_spy(df, func, schema):
        table = map_in_arrow(df, func, schema).toArrow()
        if "parcel" in table.column_names:
            shapes = (
                records.shape
                for _, chunks in read_shards(table.to_batches())
                for records in chunks
            )
            # Skip the encoded text (two fields), which is materialized rather than shuffled.
            shuffled_counts.extend(
                count for num_fields, count in shapes if num_fields > 2
            )
        return spark.createDataFrame(table)

    with scratch_scope(spark):
        model = train_suffix_tree(
            documents(spark, assign_shuffled_ids([text] * 5)), hot_share=1
        )
        monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
        [(_, *scores)] = score_texts(documents(spark, [(1, text)]), model).collect()
        remaining_dirs = list_names(
            spark, new_scratch_path(spark, "any").rpartition("/")[0] + "/*"
        )
    assert tuple(scores) == ReferenceSuffixTree([text] * 5, 3, 5).scores(text)
    assert 2000 < sum(shuffled_counts) < 2100
    assert {name.rpartition("-")[0] for name in remaining_dirs} == {
        "next-token-counts",
        "context-branches",
        "partial-scores",
    }


def test_broadcasts_unpickle_without_package_installed(spark, monkeypatch):
    values = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: values.append(value) or broadcast(value),
    )
    train_suffix_tree(documents(spark, [(1, "a b")]))
    script = "import pickle, sys; sys.modules['carsift'] = None; assert pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickle.dumps(values), check=True
    )
