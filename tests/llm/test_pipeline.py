"""Tests that each pipeline stage takes effect on its input and preserves clean documents."""

from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from tests.llm.brute_force import (
    assert_valid_packing,
    close_pairs,
    collapse_whitespace,
    find_components,
    simhash,
)
from tests.llm.odd_rows import read_table_columns
from wordheft.llm.tables import read_all_columns


def min_id_per_group(group_by_id: dict) -> set[int]:
    return set(
        {
            group: doc_id for doc_id, group in sorted(group_by_id.items(), reverse=True)
        }.values()
    )


def test_stages_on_sample_documents(
    spark, small_dir, library_ids, monkeypatch, tmp_path
):
    documents = read_all_columns(spark, small_dir, "documents")
    edits = {"doc_id": col("doc_id") + 10**6, "text": concat("text", lit(" again"))}
    near_duplicates = documents.where("n_chars > 10000").withColumns(edits)
    documents.union(near_duplicates).write.parquet(str(tmp_path / "documents.parquet"))
    read_all_columns(spark, small_dir, "labels").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    columns, stage_inputs = documents.columns, []

    def with_input_capture(stage):
        def run_stage(spark, docs, sf_dir):
            assert docs.columns == columns
            stage_inputs.append(dict(docs.select("doc_id", "text").collect()))
            return stage(spark, docs, sf_dir)

        return run_stage

    stages = [
        (name, with_input_capture(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    raw, non_toxic, high_quality, exact_deduped, near_deduped = stage_inputs
    assert (
        near_deduped.items()
        < exact_deduped.items()
        < high_quality.items()
        < non_toxic.items()
        < raw.items()
    )

    labels = read_table_columns(small_dir, "labels", "doc_id", "quality", "toxic")
    toxic_ids = {doc_id for doc_id, _, is_toxic in labels if is_toxic}
    low_quality_ids = {doc_id for doc_id, quality, _ in labels if not quality}
    clean_ids = {row[0] for row in labels} - toxic_ids - low_quality_ids
    assert len(toxic_ids & non_toxic.keys()) <= 0.25 * len(toxic_ids)
    assert len(low_quality_ids & high_quality.keys()) <= 0.1 * len(low_quality_ids)
    assert len(clean_ids & high_quality.keys()) >= 0.98 * len(clean_ids)

    assert exact_deduped.keys() == min_id_per_group(
        {doc_id: collapse_whitespace(text) for doc_id, text in high_quality.items()}
    )
    fingerprints = {doc_id: simhash(text) for doc_id, text in exact_deduped.items()}
    components = find_components(
        fingerprints.values(), close_pairs(fingerprints.values(), 2)
    )
    assert near_deduped.keys() == min_id_per_group(
        {doc_id: components[fp] for doc_id, fp in fingerprints.items()}
    )
    assert_valid_packing(
        pieces,
        [(doc_id, library_ids(text)) for doc_id, text in near_deduped.items()],
        2048,
    )


def test_filter_stages_handle_edge_case_rows_and_preserve_columns(
    spark, small_dir, odd_docs
):
    input_rows = set(odd_docs.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, odd_docs, small_dir)
        assert filtered_df.columns == odd_docs.columns, name
        assert set() < set(filtered_df.collect()) <= input_rows, name


def test_empty_input(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_all_columns(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
