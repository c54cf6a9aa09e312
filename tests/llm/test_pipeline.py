import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from footfall.tables.scratch import materialize
from tests.llm.support import collect_by_doc_id, make_documents_df, make_text
from tests.llm.test_toxicity import make_toxic_text


def write_reference_tables(data_dir, toxicity_labels, benchmark_texts):
    labels = {"doc_id": list(toxicity_labels), "toxic": list(toxicity_labels.values())}
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(pa.table(labels, schema), data_dir / "labels.parquet")
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    benchmark = pa.table(
        {"item_id": list(range(len(benchmark_texts))), "text": benchmark_texts}, schema
    )
    pq.write_table(benchmark, data_dir / "benchmark.parquet")


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    toxicity_labels = {100 + n: int(n % 4 == 0) for n in range(400)}
    benchmark_text = make_text(1001, 30)
    original = make_text(1002, 300)
    passage = make_text(1003, 100)
    write_reference_tables(tmp_path, toxicity_labels, [benchmark_text])
    rows = [
        (n, make_toxic_text(n) if toxicity_labels[n] else make_text(n, 40))
        for n in toxicity_labels
    ]
    rows += [
        (1, make_toxic_text(2000)),
        (2, original),
        (3, original),
        (4, f"{original} more"),
        (5, f"{make_text(1005, 200)}1{passage}"),
        (6, f"{passage}2{make_text(1006, 200)}"),
        (7, f"{make_text(1007, 100)} {benchmark_text}"),
        (8, None),
        (9, ""),
        (10, make_text(1010, 20_000)),
        (10, make_text(1010, 20_000)),
        (None, "no id"),
    ]
    docs_df = make_documents_df(
        spark, rows, lang=[None] * len(rows), n_chars=[None] * len(rows)
    )
    columns = docs_df.columns
    expected_ids = {doc_id for doc_id, _ in rows}
    dropped_ids_by_stage = {
        "toxicity": {None, 1, *(n for n in toxicity_labels if toxicity_labels[n])},
        "near_duplicates": {3, 4, 9},
        "repeated_passages": set(),
        "decontamination": {7},
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        expected_ids -= dropped_ids_by_stage[name]
        assert (
            docs_df.columns == columns
            and {row.doc_id for row in docs_df.collect()} == expected_ids
        )

    rows_by_id = collect_by_doc_id(docs_df)
    assert (rows_by_id[5]["text"], rows_by_id[6]["text"]) == (
        f"{make_text(1005, 200)}1",
        f"2{make_text(1006, 200)}",
    )
    assert (
        rows_by_id[5]["n_chars"] == len(rows_by_id[5]["text"])
        and rows_by_id[2]["text"] == original
    )
    assert {
        row.doc_id for row in packing_stage(spark, docs_df, str(tmp_path)).collect()
    } == expected_ids


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_reference_tables(tmp_path, {}, [])
    make_documents_df(spark, [], lang=[]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
