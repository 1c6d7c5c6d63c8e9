import pytest

from areascope import cli
from areascope.jobs import all_jobs
from areascope.sinks.versioned import Output
from tests.support import assert_tables_equal, run_reference_sql, rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(name in help_words for name in all_jobs())


def test_downstream_job_reads_upstream_labels(spark, small_dir, tmp_path):
    common_args = ["--input", small_dir, "--output", str(tmp_path), "--show", "0"]
    cli.main(["kmeans_assign", *common_args])
    cli.main(
        [
            "cluster_venue_counts",
            *common_args,
            "--labels",
            str(tmp_path / "area_labels"),
        ]
    )
    assert_tables_equal(
        Output(spark, tmp_path).read("cluster_venue_counts"),
        run_reference_sql(small_dir, "cluster_venue_counts"),
    )


def test_kmeans_assign_applies_fitted_model(spark, small_dir, tmp_path):
    common_args = ["--input", small_dir, "--output", str(tmp_path), "--show", "0"]
    cli.main(["kmeans_fit", *common_args, "--k", "2"])
    cli.main(["kmeans_assign", *common_args, "--model", str(tmp_path / "centres")])
    assert set(rows(Output(spark, tmp_path).read("area_labels"), "cluster")) == {
        (0,),
        (1,),
    }


def test_missing_inputs_exit_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                "location_study",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
    assert exc_info.value.code == 1
    assert "postal_pages cannot be read" in capsys.readouterr().err


def test_standalone_csv_does_not_require_input_tables(spark, tmp_path):
    (tmp_path / "shops.csv").write_text("name,staff\nKiosk,2")
    args = ["csv_schema_inference", "--output", str(tmp_path / "out"), "--show", "0"]
    with pytest.raises(SystemExit):
        cli.main(args)
    cli.main([*args, "--csv-dir", str(tmp_path / "shops.csv")])
    inferred_schema_df = Output(spark, tmp_path / "out").read("csv_schema_inference")
    assert rows(inferred_schema_df, "column_name", "inferred_type") == [
        ("name", "text"),
        ("staff", "integer"),
    ]
