from __future__ import annotations

import pytest

from crewledger.llm import __main__ as command_line
from crewledger.llm.token_files import read_token_files
from tests.llm.support import sample
from tests.support import rows_of, get_sample_data_path


@pytest.fixture
def run(spark, output, monkeypatch):
    def run_job(job: str):
        command_line.main(
            [job, "--source", get_sample_data_path("sf0.001"), "--output", output]
        )
        return spark.read.parquet(f"{output}/{job}")

    monkeypatch.setattr(command_line, "build_session", lambda app_name: spark)
    return run_job


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("document_fingerprints", "documents", "doc_id"),
        ("conversation_windows", "conversations", "conv_id"),
    ],
)
def test_writes_output_under_job_name(run, job, table, key):
    assert set(rows_of(run(job), key)) == {
        (row[key],) for row in sample(table, "sf0.001")
    }


def test_writes_token_files_alongside_manifest(spark, run, output):
    manifest = rows_of(run("token_file_export"), "doc_id", "start")
    assert manifest and manifest == rows_of(
        read_token_files(spark, f"{output}/token_files"), "doc_id", "start"
    )
