"""Test each stage of the corpus pipeline on the output of the previous stage."""

import shutil

import corpus_pipeline
from answerlake.llm.jobs import read_table
from answerlake.storage import materialize
from tests.lakes import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns


def test_stages_filter_deduplicate_sample_and_pack_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    documents_df = read_table(spark, data_dir, "documents")
    labels = dict(
        collect_tuples(read_table(spark, data_dir, "labels"), "doc_id", "quality")
    )
    good_doc = next(
        row
        for row in documents_df.collect()
        if labels.get(row.doc_id) and row.n_chars > 2000
    )
    # Synthetic rows: an exact duplicate, a near duplicate, and edge cases with null metadata.
    extra_rows = [
        tuple(good_doc),
        (5000, f"{good_doc.text} More.", *good_doc[2:]),
        (None, good_doc.text, *[None] * 3),
    ]
    extra_rows += [
        (6000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = input_df = with_conflicting_columns(
        documents_df.union(spark.createDataFrame(extra_rows, documents_df.schema))
    )
    output_ids = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize(stage(spark, df, data_dir))
        output_ids[stage_name] = [doc_id for (doc_id,) in collect_tuples(df, "doc_id")]

    n_correct = sum(
        (doc_id in output_ids["quality"]) == label for doc_id, label in labels.items()
    )
    assert n_correct > 0.98 * len(labels)
    assert (
        output_ids["quality"].count(good_doc.doc_id) == 2
        and 5000 in output_ids["quality"]
    )
    assert len(set(output_ids["near_duplicates"])) == len(output_ids["near_duplicates"])
    assert (
        good_doc.doc_id in output_ids["near_duplicates"]
        and 5000 not in output_ids["near_duplicates"]
    )
    assert (
        set(output_ids["mixing"])
        < set(output_ids["near_duplicates"])
        < set(output_ids["quality"])
    )
    assert 0.4 < len(output_ids["mixing"]) / len(output_ids["near_duplicates"]) < 0.6
    assert set(output_ids["packing"]) == set(output_ids["mixing"])
    assert df.filter("length(ids) <> 4 * length OR offset + length > 1024").isEmpty()


def test_empty_corpus_returns_no_sequences(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.001"
    shutil.copy(data_dir / "labels.parquet", tmp_path)
    empty_df = read_table(spark, data_dir, "documents").limit(0)
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
