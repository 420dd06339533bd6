import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from arborline.sinks.tables import read_output
from tests.comparing import read_table_rows
from tests.llm.corpus import with_conflicting_columns


def test_each_stage_drops_expected_documents_and_interrupted_run_resumes(
    spark, small_dir, tmp_path, monkeypatch
):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(small_dir, "labels") if row["quality"]
    }
    # Build synthetic documents by reversing the words of high-quality texts, to avoid duplicates and benchmark overlap.
    texts = dict.fromkeys(
        row["text"]
        for row in table.to_pylist()
        if row["doc_id"] in high_quality_ids and 2000 < row["n_chars"]
    )
    clean_texts = [" ".join(reversed(text.split(" "))) for text in list(texts)[:24:3]]
    benchmark_text = max(
        (row["text"] for row in read_table_rows(small_dir, "benchmark")), key=len
    )
    bad_docs_by_stage = {
        "quality_classifier": {101: "BUY!! NOW!! " * 50, 102: None, 103: " "},
        "exact_dedup": {104: clean_texts[0], 105: clean_texts[1].replace(" ", "", 1)},
        "jaccard_near_dedup": {106: f"{clean_texts[2]} More."},
        "decontamination": {107: f"{clean_texts[7]} {benchmark_text}"},
        "source_mixing": {},
    }
    rows = [
        *enumerate(clean_texts[:7]),
        (3, clean_texts[3]),
        (8, " ".join(clean_texts[3:7] * 100)),
        (None, clean_texts[4]),
        *(row for docs in bad_docs_by_stage.values() for row in docs.items()),
    ]
    records = [
        {"doc_id": doc_id, "text": text, "source": "web" if doc_id else None}
        for doc_id, text in rows
    ]
    input_df = with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, table.schema))
    )
    input_df.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")

    def run_pipeline(failing_stages, **mix_options):
        def interrupt(*_):
            raise InterruptedError

        with monkeypatch.context() as patch:
            stages = [
                (name, interrupt if name in failing_stages else stage)
                for name, stage in corpus_pipeline.STAGES
            ]
            patch.setattr(corpus_pipeline, "STAGES", stages)
            output_df = corpus_pipeline.run(
                spark,
                str(tmp_path),
                work=tmp_path / "work",
                run_id="first",
                **mix_options,
            )
        return output_df.collect(), dict(
            read_output(spark, tmp_path / "work/left_out").collect()
        )

    with pytest.raises(InterruptedError):
        run_pipeline(failing_stages={"jaccard_near_dedup"})
    output_rows, dropped = run_pipeline(
        failing_stages={"quality_classifier", "exact_dedup"}, temperature=1
    )

    expected_dropped = {None: "quality_classifier"} | {
        doc_id: name for name, docs in bad_docs_by_stage.items() for doc_id in docs
    }
    assert (
        sorted(row.doc_id for row in output_rows) == [*range(7), 8]
        and dropped == expected_dropped
    )
    assert [row.position for row in output_rows] == sorted(
        {row.position for row in output_rows}
    )
    for name in list(bad_docs_by_stage)[:-1]:
        assert read_output(spark, tmp_path / "work" / name).columns == input_df.columns

    output_rows, dropped = run_pipeline(
        failing_stages=list(bad_docs_by_stage)[:-1], weights={None: 1}, budget=1
    )

    assert [row.doc_id for row in output_rows] == [0]
    assert dropped == expected_dropped | dict.fromkeys(
        [*range(1, 7), 8], "source_mixing"
    )
    shares_df = read_output(spark, tmp_path / "work/source_shares").select(
        "source", "achieved_share"
    )
    assert dict(shares_df.collect()) == {None: 1, "web": 0}


def test_all_stages_handle_empty_tables(spark, empty_dir):
    output_df = corpus_pipeline.run(spark, empty_dir)
    assert (output_df.columns, output_df.count()) == (
        ["doc_id", "text", "lang", "source", "n_chars", "slot", "position"],
        0,
    )
