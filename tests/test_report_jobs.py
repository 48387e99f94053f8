"""CLI tests for the validation, exploration and evaluation jobs and the query catalogue."""

import numpy as np
import pandas as pd
import pytest

from riskloom import catalogue, cli
from riskloom.plans import sql
from riskloom.sources.schemas import CARD_FIELD_NAMES
from tests.support import (
    assert_same_rows,
    to_pandas,
    make_synthetic_cards,
    get_latest_run_dir,
    run_sql,
)


def assert_table_matches_query(
    run_dir, table_name: str, query_name: str, data_dir: str
) -> None:
    assert_same_rows(
        pd.read_parquet(run_dir / table_name),
        to_pandas(run_sql(sql.statement(query_name), data_dir)),
    )


def test_strict_card_validation_fails_after_writing_reports(
    spark, cards_path, tmp_path
):
    with pytest.raises(ValueError, match="invalid_label, negative_amount$"):
        cli.main(["validate-cards", cards_path, str(tmp_path), "--strict"])
    row_errors = pd.read_parquet(get_latest_run_dir(spark, tmp_path) / "row_faults")
    assert sorted(row_errors.itertuples(index=False)) == [
        (998, "v3", "not_finite"),
        (999, "amount", "negative"),
    ]


def test_warnings_do_not_fail_strict_card_validation(spark, tmp_path):
    input_path = tmp_path / "cards.parquet"
    output_dir = tmp_path / "output"
    make_synthetic_cards(20, 2).drop(columns="fraud_label").assign(
        time_s=np.nan
    ).to_parquet(input_path)
    cli.main(
        [
            "validate-cards",
            str(input_path),
            str(output_dir),
            "--strict",
            "--no-for-training",
        ]
    )
    checks = pd.read_parquet(get_latest_run_dir(spark, output_dir) / "checks")
    assert checks.check_name[~checks.passed].tolist() == ["missing_values"]


def test_malformed_csv_record_fails_strict_validation(spark, tmp_path):
    cards = (
        make_synthetic_cards(3, 1)
        .drop(columns="txn_id")
        .rename(columns=CARD_FIELD_NAMES | {"fraud_label": "Class"})
    )
    cards.to_csv(tmp_path / "sound.csv", index=False)
    cli.main(
        [
            "validate-cards",
            str(tmp_path / "sound.csv"),
            str(tmp_path / "output"),
            "--strict",
        ]
    )
    # Inject a non-numeric amount so that one record is rejected.
    cards.assign(Amount=["1", "many", "3"]).to_csv(tmp_path / "broken.csv", index=False)
    with pytest.raises(ValueError, match=r"validation: rejected lines of cards \(1\)"):
        cli.main(
            [
                "validate-cards",
                str(tmp_path / "broken.csv"),
                str(tmp_path / "output"),
                "--strict",
            ]
        )


def test_bank_validation_raises_only_in_strict_mode(spark, dirty_dir, tmp_path):
    cli.main(["validate-bank", dirty_dir, str(tmp_path)])
    assert_table_matches_query(
        get_latest_run_dir(spark, tmp_path),
        "checks",
        "bank_validation_report",
        dirty_dir,
    )
    assert_table_matches_query(
        get_latest_run_dir(spark, tmp_path),
        "coverage",
        "loan_ledger_coverage",
        dirty_dir,
    )
    with pytest.raises(ValueError, match="loans duplicate_ids"):
        cli.main(["validate-bank", dirty_dir, str(tmp_path), "--strict"])


def test_detector_calibration_writes_output_tables(spark, dirty_dir, tmp_path):
    cli.main(
        ["calibrate-detectors", f"{dirty_dir}/detector_scores.parquet", str(tmp_path)]
    )
    run_dir = get_latest_run_dir(spark, tmp_path)
    assert_table_matches_query(
        run_dir, "cutoff_search", "percentile_cutoff_search", dirty_dir
    )
    assert_table_matches_query(
        run_dir, "score_distribution", "detector_score_distribution", dirty_dir
    )
    assert_table_matches_query(run_dir, "flags", "detector_flags", dirty_dir)


@pytest.mark.parametrize(
    ("combination", "part"), [("weighted_average", "score"), ("voting", "prediction")]
)
def test_saved_models_are_blended_by_weight(
    spark, cards_path, tiny_dir, tmp_path, combination, part
):
    options = f"--weights boosted_trees=3 isolation_forest=1 --combination {combination} --threshold 0.25".split()
    cli.main(["blend-cards", cards_path, tiny_dir, str(tmp_path), *options])
    scored = pd.read_parquet(get_latest_run_dir(spark, tmp_path) / "predictions")
    expected = (
        3 * scored[f"boosted_trees_{part}"] + scored[f"isolation_forest_{part}"]
    ) / 4
    np.testing.assert_allclose(scored.probability, expected)
    assert (
        len(scored) == 998
        and scored.prediction.any()
        and (scored.prediction == (expected >= 0.25)).all()
    )
    assert sorted(
        pd.read_parquet(get_latest_run_dir(spark, tmp_path) / "quarantine").txn_id
    ) == [998, 999]


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--weights", "svm=1"], "unknown models"),
        (["--weights", "boosted_trees=0"], "not all 0"),
        (["--combination", "stacking"], "unknown combination"),
    ],
)
def test_invalid_blend_options_raise(
    spark, cards_path, tiny_dir, tmp_path, options, message
):
    with pytest.raises(ValueError, match=message):
        cli.main(["blend-cards", cards_path, tiny_dir, str(tmp_path), *options])


def test_queries_can_be_listed_and_run_by_name(spark, tiny_dir, tmp_path, capsys):
    cli.main(["list-queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalogue.all_queries()
    )
    cli.main(["run-query", "account_key_sets", tiny_dir, str(tmp_path)])
    assert_table_matches_query(
        get_latest_run_dir(spark, tmp_path),
        "account_key_sets",
        "account_key_sets",
        tiny_dir,
    )
    with pytest.raises(ValueError, match="roc_points"):
        cli.main(["run-query", "roc_point", tiny_dir, str(tmp_path)])
