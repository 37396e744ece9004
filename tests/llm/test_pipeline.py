"""Test that each corpus pipeline stage handles injected defects and leaves other rows unchanged."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cartlake.llm.frames import stage
from cartlake.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE
from cartlake.llm.tokens import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

SHARED_PASSAGE = generate_text(1000, 60)
CLEAN_TEXTS = {n: generate_text(n, 150) for n in range(200)} | {
    200: generate_text(200, 5000)
}
# Synthetic defects: low-quality texts, exact and near duplicates, and a shared passage.
DEFECTIVE_TEXTS = {
    300: None,
    301: "buy now " * 100,
    302: CLEAN_TEXTS[0],
    303: f"{CLEAN_TEXTS[200]} again",
    304: f"{generate_text(304, 300)}({SHARED_PASSAGE})",
    305: f"{SHARED_PASSAGE}{generate_text(305, 300)}",
}


def make_corpus(spark, texts: list, ids: list):
    indices = range(len(texts))
    docs = make_documents_df(
        spark,
        texts,
        ids,
        lang=pa.array([("en", "de", None)[n % 3] for n in indices], pa.string()),
        source=pa.array(["web" if n % 5 else None for n in indices], pa.string()),
        n_chars=pa.array([text and len(text) or None for text in texts], pa.int64()),
    )
    return with_conflicting_columns(
        docs, "row", "topic", "selected", "kept_bytes", "fingerprint"
    )


def test_stages_end_to_end(spark):
    texts = CLEAN_TEXTS | DEFECTIVE_TEXTS
    docs = input_df = make_corpus(spark, list(texts.values()), list(texts))
    stage_outputs = []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
        output_rows = docs.collect()
        assert all(
            row.n_chars == len(row.text) and row.topic == row.row == "mine"
            for row in output_rows
        )
        stage_outputs.append({row.doc_id: row.text for row in output_rows})
        assert len(stage_outputs[-1]) == len(output_rows)
    filtered, deduped, trimmed, sampled = stage_outputs
    assert set(texts) - set(filtered) == {300, 301}
    assert set(filtered) - set(deduped) == {302, 303}
    assert trimmed == CLEAN_TEXTS | {
        304: f"{generate_text(304, 300)}()",
        305: generate_text(305, 300),
    }
    assert sampled.items() < trimmed.items()
    assert sum(doc_id % 5 == 0 for doc_id in sampled) > 0.22 * len(sampled)

    ids_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs, "").orderBy("start").collect()
    ):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(TOKENIZER_FILE)))
    assert {tokens.pop() for tokens in ids_by_doc.values()} == {EOS_TOKEN_ID}
    assert {
        doc_id: tokenizer.decode(tokens) for doc_id, tokens in ids_by_doc.items()
    } == sampled


@pytest.mark.parametrize(
    "name, expected_rows",
    [
        ("quality_rules", {3}),
        ("simhash_near_dedup", {9}),
        ("suffix_array_dedup", {8}),
        ("source_mixing", range(1, 13)),
        ("packing", {12}),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, expected_rows):
    texts = [*EDGE_CASE_TEXTS, CLEAN_TEXTS[1], CLEAN_TEXTS[1], CLEAN_TEXTS[2]]
    docs = make_corpus(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 20, 20, None])
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs, "").collect())
        in expected_rows
    )


def test_empty_table(spark, tmp_path):
    make_corpus(spark, [], []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_resumes_after_failure_and_restarts_on_changed_input(
    spark, tmp_path, monkeypatch
):
    calls = []

    def increment_doc_id(spark, docs, sf_dir):
        calls.append(docs.first().doc_id)
        should_fail = len(calls) == 2
        return docs.selectExpr(
            f"IF({should_fail}, raise_error('stopped'), doc_id + 1) AS doc_id"
        )

    def write_input(doc_id):
        pq.write_table(pa.table({"doc_id": [doc_id]}), tmp_path / "documents.parquet")

    def run_pipeline():
        paths = corpus_pipeline.run_resumably(spark, str(tmp_path), f"{tmp_path}/out")
        return [row.doc_id for row in spark.read.parquet(paths["second"]).collect()]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", increment_doc_id), ("second", increment_doc_id)],
    )
    write_input(10)
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [12]
    write_input(20)
    assert run_pipeline() == [22]
    assert calls == [10, 11, 11, 20, 21]
