"""Test the corpus queries against reference SQL and on empty tables, and the pipeline end to end."""

import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from carsift.llm import queries
from carsift.llm.cli import main, named_queries
from carsift.llm.tokenization import ID_TYPE, default_tokenizer_path
from tests.llm.corpora import random_text
from tests.support import make_arrow_table, assert_matches_sql, expected_sql

QUERIES = list(named_queries().values())
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def write_corpus(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("query", list(filter(expected_sql, QUERIES)))
def test_matches_reference_sql_on_sample_tables(spark, small_tables, query):
    assert assert_matches_sql(spark, query, small_tables).num_rows > 0


def test_empty_tables_return_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: query(spark, data_dir).collect(),
            [corpus_pipeline.run, *QUERIES],
        )
        assert list(results) == [[]] * 11


def test_cli_writes_query_result(spark, small_tables, tmp_path):
    main(["exact_top_k", small_tables, str(tmp_path / "result")])
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == queries.exact_top_k(spark, small_tables).count()
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(2)
    first, second, third, fourth, footer, item = (
        random_text(rng, n).replace("\n", " ") for n in (900, 60, 60, 60, 8, 20)
    )
    texts = [
        first,
        f"{second}\n{footer}",
        f"{third}\n{footer}!",
        first,
        first.upper(),
        f"{fourth} {item}",
        "123",
        None,
    ]
    rows = [(doc_id, text, "xx", None, 0) for doc_id, text in enumerate(texts)] + [
        (8, "другой язык", None, None, 0)
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, item)])

    docs, doc_ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        assert ", ".join(map(" ".join, docs.dtypes)) == SCHEMAS["documents"]
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        doc_ids_by_stage.append(sorted({row.doc_id for row in docs.collect()}))
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 4, 5],
        [0, 1, 2, 4, 5],
        [0, 1, 2, 5],
        [0, 1, 2],
        [0, 1, 2],
    ]

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    pieces = docs.orderBy("piece").collect()
    ids = [
        np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), ID_TYPE
        )
        for doc_id in range(3)
    ]
    assert [tokenizer.decode(row[:-1].tolist()) for row in ids] == [
        first,
        f"{second}\n{footer}",
        third,
    ]
