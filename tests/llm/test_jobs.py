import os

import pytest

from capwise.llm import jobs

JOBS = {
    jobs.packed_documents_job: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    jobs.repeated_phrases_job: "doc_id n_words n_removed kept_sha256",
    jobs.host_quality_job: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    jobs.secret_spans_job: "doc_id n_assign n_access n_hex base_sha256 spans",
    jobs.quality_scores_job: "doc_id held_out score predicted",
    jobs.repeated_substrings_job: "doc_id n_bytes n_removed n_spans kept_sha256",
    jobs.contaminated_documents_job: "doc_id n_words n_hit n_items items_sha256 contaminated",
    jobs.url_verdicts_job: "page_id host path rule verdict",
    jobs.near_duplicate_documents_job: "doc_id n_shingles component_id",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_every_row_of_odd_tables_has_a_result(spark, data_dir, job):
    root = os.path.join(data_dir, "odd")
    result = job(spark, root)
    assert result.columns == JOBS[job].split()
    table = "pages" if "page_id" in result.columns else "documents"
    rows = result.select(result.columns[0])
    if job is jobs.packed_documents_job:
        rows = result.where("start = 0").select("doc_id")
    expected = spark.read.parquet(f"{root}/{table}.parquet").select(result.columns[0])
    assert sorted(map(str, rows.toPandas().iloc[:, 0])) == sorted(map(str, expected.toPandas().iloc[:, 0]))
