from collections import Counter

import numpy as np

import corpus_pipeline
from tests.llm import corpus
from tiercast.session import materialize_as_parquet


def test_stages_handle_edge_cases_and_preserve_clean_rows(
    spark, odd_docs, corpus_dir, token_ids
):
    docs_df = odd_docs
    texts_by_stage = {"raw": Counter(row[1] for row in corpus.EDGE_CASE_ROWS)}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_parquet(stage(spark, docs_df, corpus_dir))
        texts_by_stage[name] = Counter(row.text for row in docs_df.collect())
        assert docs_df.dtypes == odd_docs.dtypes

    def count_near_duplicates(stage_name: str) -> int:
        return sum(
            count
            for text, count in texts_by_stage[stage_name].items()
            if len(corpus.spaced_words(text)) == 200
        )

    assert {None, "", "!"} <= set(texts_by_stage["raw"] - texts_by_stage["language_id"])
    assert (
        count_near_duplicates("language_id"),
        count_near_duplicates("near_dedup"),
    ) == (4, 1) and max(texts_by_stage["near_dedup"].values()) == 1
    assert any(
        text.startswith(corpus.generate_text(20, 1))
        for text in texts_by_stage["near_dedup"] - texts_by_stage["decontamination"]
    )
    assert [
        "<EMAIL>" in text
        for text in texts_by_stage["pii"] - texts_by_stage["decontamination"]
    ] == [True]
    assert all(
        texts_by_stage["pii"][row[1]] == 1 for row in corpus.EDGE_CASE_ROWS[-16:-1]
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(token_ids(text)) for text in texts_by_stage["pii"]
    )


def test_stages_handle_empty_input(spark, no_docs, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert materialize_as_parquet(stage(spark, no_docs, corpus_dir)).count() == 0


def test_pipeline_retains_most_documents_and_packs_redacted_text(
    spark, sample_root, token_ids, tmp_path
):
    pieces = (
        corpus_pipeline.run(spark, str(sample_root / "sf0.001"), str(tmp_path))
        .toPandas()
        .sort_values("piece")
    )
    assert (
        150 < pieces["doc_id"].nunique() < 190
        and pieces.groupby("sequence_id")["length"].sum().max() <= 2048
    )
    tokens_by_doc = {
        doc_id: np.concatenate(list(doc_pieces)).tolist()
        for doc_id, doc_pieces in pieces.groupby("doc_id")["ids"]
    }
    assert tokens_by_doc == {
        row.doc_id: token_ids(row.text)
        for row in spark.read.parquet(str(tmp_path / "pii")).collect()
    }
