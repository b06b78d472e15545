import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from siltless.llm import cli
from tests.llm.corpora import documents, prose, table


@pytest.fixture
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, conf: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["--help"])

    help_text = capsys.readouterr().out
    assert exc_info.value.code == 0
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_job_writes_output_and_fails_if_path_exists(spark, shared_session, tmp_path):
    # Synthetic URLs.
    pages = [(1, "https://casino.example.net/"), (2, "https://example.org/fr/")]
    table(spark, pages, "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    argv = ["url_verdicts", str(tmp_path), "--output", f"{tmp_path}/verdicts"]

    cli.main(argv)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(argv)

    output_table = pq.read_table(tmp_path / "verdicts").sort_by("page_id")
    assert output_table["verdict"].to_pylist() == ["block", "allow"]


def test_pipeline_reports_each_stage(spark, shared_session, lake, monkeypatch, capsys):
    documents(spark, [prose(1), None]).write.parquet(
        lake.path("input", "documents.parquet")
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])

    corpus_pipeline.main(
        [lake.path("input"), "--lake", lake.root, "--schema", lake.schema]
    )

    assert capsys.readouterr().out == f"{lake.schema}.sentencepiece: 2 documents\n"
