"""Tests for the command-line interface and job output locations."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from wreckoner.__main__ import main
from wreckoner.jobs import all_jobs
from wreckoner.sources import storage


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert all_jobs().keys() <= set(capsys.readouterr().out.split())


def test_job_saves_its_result(spark, tiny_dir, tmp_path):
    options = [f"--output-dir={tmp_path}", f"--save-to={tmp_path}/result"]
    main(["prepare_accidents", tiny_dir, *options])
    prepared_df, result_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("prepared", "result")
    )
    assert prepared_df.count() == result_df.count() > 0


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []


def make_fake_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_output_dirs_are_unique_and_under_checkpoint_dir():
    session = make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    paths = {storage.resolve_output_dir(session, "job") for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith("hdfs:///shared/job-") for path in paths
    )


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(make_fake_session({}))


def test_partially_written_table_is_overwritten(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "part-0.parquet").write_text(
        "made-up remains of a stopped write"
    )
    assert (
        storage.write_table_if_absent(spark.range(3), f"{tmp_path}/table").count() == 3
    )
    assert (
        storage.write_table_if_absent(spark.range(9), f"{tmp_path}/table").count() == 3
    )
