"""Tests that each corpus pipeline stage is applied and that the filters retain clean documents."""

import pytest

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, prose, table

INPUT_SCHEMA = f"{DOCUMENTS_SCHEMA}, score string, row string"
CLEAN_DOCS = [
    (doc_id, prose(doc_id, 80 + doc_id, language), language)
    for doc_id, language in enumerate(["aa", "bb"] * 60)
]
# Synthetic low-quality, unknown-language and duplicate documents.
LOW_QUALITY_DOCS = [
    (200 + seed, "!! ".join(prose(seed).upper().split()), "aa") for seed in range(20)
]
FOREIGN = (
    300,
    prose(300).translate(str.maketrans("aiuktnmrKTNMR", "αιυκτνμρΚΤΝΜΡ")),
    None,
)
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1], "aa"),
    (401, CLEAN_DOCS[1][1] + " Genung.", None),
    CLEAN_DOCS[2],
]
NULL_OR_EMPTY_DOCS = [(500, None, None), (501, "", "aa"), (None, prose(502), "aa")]


def documents(spark, rows):
    full_rows = [
        (
            *row,
            [None, "small", "large", "large"][(row[0] or 0) % 4],
            None,
            "mine",
            "too",
        )
        for row in rows
    ]
    return table(spark, full_rows, INPUT_SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(
        spark,
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, FOREIGN, *DUPLICATE_DOCS, *NULL_OR_EMPTY_DOCS],
    ).write.parquet(f"{path}/documents.parquet")
    labels = [
        (doc_id, int(doc_id < 200))
        for doc_id, *_ in [*CLEAN_DOCS[::3], *LOW_QUALITY_DOCS[::2]]
    ]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_filter_stages_retain_exactly_the_clean_documents(spark, folder):
    docs, ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = table(spark, stage(spark, docs, folder).collect(), INPUT_SCHEMA)
        ids_by_stage.append({row.doc_id for row in docs.collect()})

    assert 300 in ids_by_stage[0] and ids_by_stage[0].isdisjoint(range(200, 220))
    assert {400, 401} <= ids_by_stage[1] and ids_by_stage[1].isdisjoint([300, 500, 501])
    assert docs.orderBy("doc_id").collect() == documents(spark, CLEAN_DOCS).collect()


def test_run_returns_tokenised_mix_of_clean_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in rows} < set(range(120))
    assert len({row.doc_id for row in rows}) < len(rows) == pytest.approx(120, abs=35)
    assert all(
        row.n_tokens == len(row.ids) > 80 and (row.score, row.row) == ("mine", "too")
        for row in rows
    )


@pytest.mark.parametrize("rows", [[], [*NULL_OR_EMPTY_DOCS, *NULL_OR_EMPTY_DOCS]])
def test_all_stages_handle_empty_input_and_edge_case_rows(spark, folder, rows):
    docs = documents(spark, rows)
    results = [stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    counts = [result.count() for result in results]
    assert (counts[1], counts[2], counts[4]) == ((2, 2, 6) if rows else (0, 0, 0))
