"""End-to-end tests that run the pipeline stages in order and validate each against its input."""

from collections import Counter

import corpus_pipeline
from lapsewise.llm.tables import TABLES, read_corpus
from lapsewise.sources.scratch import materialize
from lapsewise.sources.tables import save_table, table_path
from tests.llm.support import generate_text, make_corpus_df, add_conflicting_columns
from tests.support import as_dicts, get_data_dir


def test_each_stage_processes_previous_stage_output(spark):
    data_dir = get_data_dir("sf0.001")
    base_text = generate_text(1, 400)
    shared_passage = generate_text(2, 60)
    other_text = generate_text(3, 400)
    injected_rows = [
        (-9, f"{base_text}\n{shared_passage}"),
        (-8, f"{base_text}\n{shared_passage}"),
        (-3, None),
        (-2, ""),
    ]
    injected_rows += [
        (-7, f"{base_text} changed\n{shared_passage}"),
        (-6, f"{shared_passage}\n{other_text}"),
    ]
    injected_rows += [(-4, generate_text(4, 50_000))] * 2 + [
        (None, generate_text(5, 300)),
        (-5, "ha " * 99),
    ]
    docs_df = read_corpus(spark, data_dir, "documents").union(
        make_corpus_df(spark, "documents", injected_rows)
    )
    docs_df = add_conflicting_columns(docs_df, "kept", "key", "variant")
    input_columns, stage_outputs = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        stage_outputs.append(as_dicts(docs_df))

    filtered_docs, deduped_docs, span_deduped_docs = (
        {row["doc_id"]: row for row in rows} for rows in stage_outputs[:3]
    )
    assert {doc_id for doc_id in filtered_docs if doc_id is None or doc_id < 0} == {
        -9,
        -8,
        -7,
        -6,
        -4,
        None,
    }
    assert {doc_id for doc_id in deduped_docs if doc_id is None or doc_id < 0} == {
        -9,
        -6,
        -4,
        None,
    }
    assert len(deduped_docs) == len(stage_outputs[1])
    assert span_deduped_docs[-9]["text"] == f"{base_text}\n{shared_passage}"
    assert (span_deduped_docs[-6]["text"], span_deduped_docs[-6]["n_chars"]) == (
        f"\n{other_text}",
        len(other_text) + 1,
    )
    mixed_rows, pieces = stage_outputs[3:]
    assert all(row == span_deduped_docs[row["doc_id"]] for row in mixed_rows)
    copy_counts = Counter(row["doc_id"] for row in mixed_rows)
    assert set(copy_counts.values()) == {1, 2}
    assert (
        Counter(piece["doc_id"] for piece in pieces if piece["start"] == 0)
        == copy_counts
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name in TABLES:
        save_table(make_corpus_df(spark, name, []), table_path(str(tmp_path), name))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
