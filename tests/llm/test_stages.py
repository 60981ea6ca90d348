from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from sitecast.llm import stages
from sitecast.llm.frames import store
from sitecast.llm.queries import read_table
from sitecast.operators import joins
from tests.compare import collect_sorted_rows
from tests.llm.corpora import generate_text, add_conflicting_columns, write_tables
from tests.stopping import stop_before_commit

EXTRA_COLUMNS = (
    "score",
    "predicted",
    "kept",
    "class_id",
    "spans",
    "size",
    "draw",
    "repeats",
    "row",
    "rest",
    "length",
)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Return a corpus directory and its texts by ID. Documents 0 to 29 are toxic and use a placeholder insult."""
    rng = random.Random(17)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 400)
    texts = {
        n: "numbskull. ".join(generate_text(rng, 20) for _ in range(3))
        for n in range(30)
    }
    texts |= {n: generate_text(rng, 60) for n in range(30, 120)}
    texts |= {
        200: original,
        201: original,
        202: f"{original} more",
        210: f"{passage}§",
        211: generate_text(rng, 30_000),
    }
    texts |= {
        212: f"{generate_text(rng, 90)}¶{passage}!",
        213: original[:900],
        220: None,
        221: "",
    }
    docs = [
        {
            "doc_id": n,
            "text": text,
            "source": ["a", "b", "c", None][n % 4],
            "n_chars": text and len(text) or None,
        }
        for n, text in texts.items()
    ]
    docs += [docs[50], {"doc_id": None, "text": generate_text(rng, 60)}]
    labels = [{"doc_id": n, "toxic": int(n < 30)} for n in range(120)]
    return (
        write_tables(
            tmp_path_factory.mktemp("stages"), {"documents": docs, "labels": labels}
        ),
        texts,
    )


@pytest.fixture(scope="module")
def outputs(spark, corpus) -> dict:
    """Return each stage's output rows, for input with extra columns whose names conflict with the operators' own."""
    docs = add_conflicting_columns(
        read_table(spark, corpus[0], "documents"), *EXTRA_COLUMNS
    )
    rows_by_stage = {}
    for _, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = store(stage(spark, docs, corpus[0]))
        assert docs.dtypes == input_docs.dtypes or stage is stages.pack_sequences
        rows_by_stage[stage] = docs.collect()
    return rows_by_stage


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_drops_toxic_documents(outputs, corpus):
    assert ids(outputs[stages.drop_toxic]) == Counter(
        [*(n for n in corpus[1] if n >= 30), 50, None]
    )


def test_keeps_one_document_per_near_duplicate_group(outputs):
    assert ids(outputs[stages.drop_toxic]) - ids(
        outputs[stages.drop_near_copies]
    ) == Counter([50, 201, 202])


def test_removes_repeated_passages_from_later_documents(outputs, corpus):
    before, after = (
        {row.doc_id: row for row in outputs[stage]}
        for _, stage in corpus_pipeline.STAGES[1:3]
    )
    assert before.keys() - after.keys() == {213} and [
        n for n in after if after[n] != before[n]
    ] == [212]
    assert after[212].text == corpus[1][212].partition("¶")[0] + "¶!" and after[
        212
    ].n_chars == len(after[212].text)


def test_salted_joins_preserve_results_and_nested_columns(
    spark, corpus, outputs, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    nested_exprs = "map('id', doc_id) AS tags", "struct(map(1, 2) AS inner) AS _share"
    docs = read_table(spark, corpus[0], "documents").selectExpr("*", *nested_exprs)
    for _, stage in corpus_pipeline.STAGES:
        assert all(
            row.tags == {"id": row.doc_id} and row["_share"].inner == {1: 2}
            for row in docs.collect()
        )
        docs = store(stage(spark, docs, corpus[0]))
        assert ids(docs.collect()) == ids(outputs[stage])


def test_source_mix_upsamples_documents_and_is_fully_packed(outputs):
    mixed = outputs[stages.mix_sources]
    assert (
        set(mixed) <= set(outputs[stages.cut_repeated_passages])
        and max(ids(mixed).values()) == 2
    )
    assert all(row[name] == name for row in mixed for name in EXTRA_COLUMNS)
    assert ids(
        chunk for chunk in outputs[stages.pack_sequences] if chunk.start == 0
    ) == ids(mixed)


def test_pipeline_handles_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage_unless_inputs_changed(
    spark, tmp_path
):
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            calls.append(doc_id)
            return docs.filter(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    def run_pipeline(*ids_to_drop):
        calls.clear()
        result = stages.run_stages(
            spark,
            list(map(make_drop_stage, ids_to_drop)),
            str(tmp_path),
            str(tmp_path / "stages"),
        )
        return [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")], calls

    write_tables(tmp_path, {"documents": [{"doc_id": n} for n in range(4)]})
    with stop_before_commit("without_2"):
        run_pipeline(1, 2)
    assert run_pipeline(1, 2) == ([0, 3], [2])
    assert run_pipeline(1, 2) == ([0, 3], [])
    assert run_pipeline(3, 2) == ([0, 1], [3, 2])
    write_tables(tmp_path, {"documents": [{"doc_id": n} for n in range(5)]})
    assert run_pipeline(1, 2) == ([0, 3, 4], [1, 2])
