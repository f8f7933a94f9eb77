import pytest

from tripstrata.llm import __main__ as command_line
from tripstrata.llm.jobs import JOBS


def test_job_writes_output(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "create_session", lambda name: spark)
    command_line.main(["document_shards", tiny_dir, str(tmp_path / "placed")])
    assert spark.read.parquet(str(tmp_path / "placed")).count() == 200


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())
