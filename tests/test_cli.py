import shutil

import pytest

from tractwise.cli import build_parser, discover_jobs, main


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert {"run_study", "split_audit", "start_scoring"} <= discover_jobs().keys()
    assert all(name in help_text for name in discover_jobs())


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["no_such_job"])


def test_result_is_printed_to_stdout(spark, data_dir, capsys):
    main(["column_profile", data_dir])
    assert "ocean_proximity" in capsys.readouterr().out


def test_options_are_passed_to_job_and_result_is_saved(spark, data_dir, folder):
    main(
        [
            "row_slice",
            data_dir,
            "--start",
            "10",
            "--stop",
            "12",
            "--save-to",
            folder.path("out"),
        ]
    )
    saved_df = spark.read.parquet(folder.path("out"))
    assert sorted(row.position for row in saved_df.collect()) == [10, 11]


def test_streaming_job_processes_all_available_input(spark, data_dir, tmp_path, folder):
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    shutil.copy(f"{data_dir}/new_districts.parquet", source_dir)
    main(
        ["start_input_profile", str(source_dir), folder.root, "--files-per-batch", "1"]
    )
    main(["read_input_profile", folder.root, "--save-to", folder.path("out")])
    assert spark.read.parquet(folder.path("out")).count() == 8
