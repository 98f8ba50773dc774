"""End-to-end tests for the corpus pipeline. The token in ``DOC_WITH_SECRET`` is fake."""

import corpus_pipeline
from marketmile.llm.__main__ import main
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    random_text,
    write_corpus,
)

CLEAN_DOCS = make_document_rows([random_text(seed, 150) for seed in range(20, 50)])
LOW_QUALITY_DOC = (200, random_text(1, 100).replace(" ", " ### "), "src0")
NEAR_DUPLICATE_DOC = (201, CLEAN_DOCS[0][1] + " again", "src1")
DOC_WITH_SECRET = (202, random_text(2, 60) + " token = 'abc123def456'", "src0")


def test_each_stage_produces_expected_output(spark, tmp_path):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *CLEAN_DOCS,
            LOW_QUALITY_DOC,
            NEAR_DUPLICATE_DOC,
            DOC_WITH_SECRET,
        ],
    )
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())
    filtered, deduplicated, masked, mixed, tokenized = results

    def get_sorted_ids(rows):
        return sorted((row[0] for row in rows), key=str)

    expected_rows = (
        [EDGE_CASE_ROWS[i] for i in (5, 7, 9, 11, 13)] + CLEAN_DOCS + [DOC_WITH_SECRET]
    )
    assert get_sorted_ids(filtered) == get_sorted_ids(
        [*expected_rows, EDGE_CASE_ROWS[8], EDGE_CASE_ROWS[10], NEAR_DUPLICATE_DOC]
    )
    assert (
        get_sorted_ids(deduplicated)
        == get_sorted_ids(masked)
        == get_sorted_ids(expected_rows)
    )
    assert [row.text[-19:] for row in set(masked) - set(deduplicated)] == [
        " token = '[SECRET]'"
    ]
    assert set(mixed) <= set(masked) and len(mixed) > len(masked)
    assert get_sorted_ids(tokenized) == get_sorted_ids(mixed)
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in tokenized)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


def test_cli_writes_report(spark, tmp_path):
    main(
        [
            "secret_report",
            write_corpus(tmp_path, [DOC_WITH_SECRET]),
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().n_assign == 1
