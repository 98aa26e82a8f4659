import numpy as np
import pytest

import corpus_pipeline
from tallyhouse.llm.steps import materialize_to_parquet
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

SHARED_PASSAGE = generate_text(100, 60)
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 150, ("aa", "bb")[doc_id % 2]) for doc_id in range(40)
} | {None: generate_text(40, 30_000)}
INJECTED_DOCS = {
    50: None,
    51: "",
    52: "12345",
    60: CLEAN_DOCS[0],
    62: CLEAN_DOCS[2] + " one more",
    70: f"{generate_text(70, 100)}<{SHARED_PASSAGE}>",
    72: f"[{SHARED_PASSAGE}]{generate_text(72, 100)}",
    74: SHARED_PASSAGE,
}


def collect_stage_results(spark, docs_df) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert not results or docs_df.columns == DOCUMENTS_SCHEMA.names
        docs_df = materialize_to_parquet(stage(spark, docs_df, "unused"), name)
        results.append(docs_df.collect())
    return results


def test_applies_every_stage_and_preserves_clean_documents(spark, expected_ids):
    rows = [*CLEAN_DOCS.items(), *INJECTED_DOCS.items(), (4, CLEAN_DOCS[4])]
    ids = [doc_id for doc_id, _ in rows]
    languages = [
        None if doc_id in (None, 1) else ("aa", "bb")[doc_id % 2] for doc_id in ids
    ]
    sources = [("web", "books", None)[index % 3] for index in range(len(rows))]
    docs_df = make_documents(
        spark, [text for _, text in rows], doc_id=ids, lang=languages, source=sources
    )
    identified, deduplicated, span_deduplicated, mixed, encoded = collect_stage_results(
        spark, with_conflicting_columns(docs_df, "kept", "accepted", "size")
    )

    assert {row.doc_id for row in identified} == set(ids) - {50, 51, 52}
    assert {row.doc_id: row.lang for row in identified}[1] == "bb"
    assert len(deduplicated) == len(CLEAN_DOCS) + 3 and {
        row.doc_id for row in deduplicated
    } == {*CLEAN_DOCS, 70, 72, 74}
    texts = {row.doc_id: row.text for row in span_deduplicated}
    assert texts == CLEAN_DOCS | {
        70: f"{generate_text(70, 100)}<>",
        72: f"[]{generate_text(72, 100)}",
    }
    word_count = sum(len(text.split()) for text in texts.values())
    assert sum(len(row.text.split()) for row in mixed) == pytest.approx(
        1.5 * word_count, abs=2
    )
    assert all(row.n_chars == len(row.text) for row in span_deduplicated + mixed)
    assert all(row.is_lossless for row in encoded)
    token_ids = sorted(np.frombuffer(row.token_ids, "<u4").tolist() for row in encoded)
    assert token_ids == sorted(expected_ids(row.text) for row in mixed)


def test_pipeline_handles_empty_input(spark, folder):
    make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
