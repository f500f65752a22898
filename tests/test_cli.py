"""End-to-end tests for the CLI, from argument parsing to output files."""

import os

import pytest

from lapsewise.cli import main
from lapsewise.sources.tables import table_path
from tests.odd_exports import HEADER, RECORD
from tests.support import read_csv_rows


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    later_record = RECORD.replace("2024-01-15", "2024-02-15").replace("007", "7")
    (inbox_dir / "sales.csv").write_text(
        f"{HEADER}\n{RECORD}\n{later_record}\n", "utf-8"
    )
    return inbox_dir


def run(*args):
    main([str(arg) for arg in args])


def test_run_without_training(inbox, tmp_path):
    run("run", "--exports", inbox, "--out", tmp_path, "--churn-days", 30, "--no-train")

    labels = {
        row["customer_id"]: row["churned"]
        for row in read_csv_rows(tmp_path / "profile")
    }
    assert labels == {"007": "1", "7": "0"}
    assert not (tmp_path / "predictions").exists()


def test_prepare_then_train(odd_dir, tmp_path):
    run("prepare", "--sales", table_path(odd_dir, "card_sales"), "--out", tmp_path)
    input_args = ["--profile", tmp_path / "profile", "--dataset", tmp_path / "dataset"]
    options = ["--learner", "forest", "--risk-cuts", "0,0,0", "--explain"]

    run("train", *input_args, "--out", tmp_path, *options)

    assert {row["risk"] for row in read_csv_rows(tmp_path / "predictions")} == {
        "Critico"
    }
    assert read_csv_rows(tmp_path / "shap_importance")


def test_translate_renames_columns_and_preserves_values(odd_dir, tmp_path):
    sales_path = table_path(odd_dir, "card_sales")
    spanish_dir = tmp_path / "es"
    run("run", "--sales", sales_path, "--learner", "forest", "--out", tmp_path)

    run("translate", "--results", tmp_path, "--out", spanish_dir)

    for table in ("profile", "dataset", "predictions"):
        versions = [
            read_csv_rows(output_dir / table) for output_dir in (tmp_path, spanish_dir)
        ]
        original, translated = (
            sorted(tuple(row.values()) for row in rows) for rows in versions
        )
        assert translated == original
    assert {"COD_NRO_TARJETA", "p_abandono", "riesgo"} <= set(
        read_csv_rows(spanish_dir / "predictions")[0]
    )
    features = set(read_csv_rows(spanish_dir / "dataset")[0]) - {
        "COD_NRO_TARJETA",
        "ABANDONO",
    }
    assert {"EDAD", "SEXO_M", "SEXO_m", "REGION_MAS_FRECUENTE_Sur "} <= features
    assert {
        row["feature"] for row in read_csv_rows(spanish_dir / "importances")
    } == features


def test_fit_then_score(odd_dir, inbox, tmp_path):
    model_dir = tmp_path / "model"
    run(
        "fit",
        "--sales",
        table_path(odd_dir, "card_sales"),
        "--learner",
        "forest",
        "--out",
        model_dir,
    )

    run("score", "--exports", inbox, "--model", model_dir, "--out", tmp_path)

    assert {row["customer_id"] for row in read_csv_rows(tmp_path / "predictions")} == {
        "007",
        "7",
    }


def test_follow_loads_each_file_once_regardless_of_mtime(spark, inbox, tmp_path):
    follow_args = ["follow", "exports", "--inbox", inbox, "--out", tmp_path / "home"]
    run(*follow_args)
    (inbox / "found in a drawer.csv").write_text(f"{HEADER}\n{RECORD}\n", "utf-8")
    os.utime(inbox / "found in a drawer.csv", (10**9, 10**9))

    run(*follow_args)

    assert spark.read.parquet(str(tmp_path / "home" / "sales")).count() == 3


def test_invalid_input_fails_and_preserves_previous_output(inbox, tmp_path, capsys):
    output_dir = tmp_path / "out"
    (inbox / "sales.csv").write_text(
        f"{HEADER}\n{RECORD.replace('-15', '-15 10:30')}", "utf-8"
    )
    run("prepare", "--exports", inbox, "--out", output_dir, "--time-formats", "HH:mm")
    previous_output = {path: path.read_bytes() for path in output_dir.rglob("part-*")}

    with pytest.raises(SystemExit) as exc_info:
        run("prepare", "--exports", inbox, "--out", output_dir)

    assert exc_info.value.code == 1 and "bad_values" in capsys.readouterr().err
    assert previous_output == {path: path.read_bytes() for path in previous_output}
    assert len(read_csv_rows(output_dir / "profile")) == 1


def test_invalid_risk_cuts_raise_usage_error(inbox, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(
            "run",
            "--exports",
            inbox,
            "--out",
            tmp_path / "out",
            "--risk-cuts",
            "0.2,0.4",
        )

    assert "three numbers between 0 and 1" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
