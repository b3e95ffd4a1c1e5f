import json
import os
import subprocess
import sys
from pathlib import Path
from textwrap import dedent

import pytest

import mergewright
from mergewright.cli import main
from mergewright.sources.schemas import TABLES
from tests.support import assert_rows, table, write_tables


def run_consolidate(tmp_path, source_dir, target, manifest, *options):
    manifest_path = tmp_path / "manifest.json"
    manifest_path.write_text(json.dumps(manifest))
    return main(
        [
            "consolidate",
            "--source",
            source_dir,
            "--target",
            target.root,
            "--manifest",
            str(manifest_path),
            *options,
        ]
    )


def test_run_passes_options_to_job_and_writes_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        executives=[
            {"id": 1, "all_job_titles": ["CTO"]},
            {"id": 2, "all_job_titles": ["CFO"]},
        ],
    )
    output_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "match_job_titles",
                "--data",
                data_dir,
                "--titles",
                "CTO",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert_rows(spark.read.parquet(output_dir), [(1, 1, True)])


def test_consolidate_fails_until_every_table_is_loaded_or_excluded(tmp_path, target):
    data_dir = write_tables(tmp_path / "data", parties=[{"id": 1}], deals=[])
    assert run_consolidate(tmp_path, data_dir, target, {"load": ["parties"]}) == 1
    assert (
        run_consolidate(
            tmp_path, data_dir, target, {"load": ["parties"]}, "--mode", "validate-only"
        )
        == 1
    )
    assert (
        run_consolidate(
            tmp_path, data_dir, target, {"load": ["parties"], "exclude": ["deals"]}
        )
        == 0
    )
    assert (
        run_consolidate(
            tmp_path, data_dir, target, {"load": ["parties"]}, "--mode", "validate-only"
        )
        == 0
    )


def test_jobs_read_from_target_and_replaced_data_is_listed_as_unused(
    spark, tmp_path, target, capsys
):
    for title in ("CTO", "CFO"):
        target.replace(
            "executives",
            table(spark, "executives", [{"id": 1, "all_job_titles": [title]}]),
        )
    assert (
        main(
            [
                "run",
                "match_job_titles",
                "--data",
                target.root,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert_rows(spark.read.parquet(str(tmp_path / "result")), [(1, 1, False)])
    assert main(["run", "classify_contacts", "--data", target.root]) == 1
    assert main(["unused", "--target", target.root]) == 0
    (unused_dir,) = capsys.readouterr().out.splitlines()
    assert unused_dir.startswith(f"{target.root}/data/executives/1-")


def test_check_fails_on_foreign_key_violation(spark, tmp_path, capsys):
    empty_tables = dict.fromkeys(TABLES, ())
    assert (
        main(["check", "--data", write_tables(tmp_path / "clean", **empty_tables)]) == 0
    )
    invalid_dir = write_tables(
        tmp_path / "broken", **empty_tables | {"parties": [{"id": 1, "parent_id": 2}]}
    )
    assert main(["check", "--data", invalid_dir]) == 1
    assert capsys.readouterr().out == "parties.parent_id: 1\n"


def test_failed_check_writes_results_and_exits_with_status_1(spark, tmp_path):
    empty_tables = dict.fromkeys(TABLES, ())
    lagging_sequence = {
        "db_id": 1,
        "area": "target",
        "object_kind": "table",
        "counter_value": 1,
        "max_key": 2,
    }
    invalid_tables = {
        "parties": [{"id": 1, "parent_id": 2}],
        "db_catalog": [lagging_sequence],
    }
    valid_dir = write_tables(tmp_path / "clean", **empty_tables)
    invalid_dir = write_tables(tmp_path / "broken", **empty_tables | invalid_tables)
    for job in ("check_foreign_keys", "integrity_audit"):
        assert main(["run", job, "--data", valid_dir]) == 0
        assert (
            main(["run", job, "--data", invalid_dir, "--output", str(tmp_path / job)])
            == 1
        )
        assert not spark.read.parquet(str(tmp_path / job)).isEmpty()


def test_python_udf_jobs_run_without_package_installed_on_workers(data_root, tmp_path):
    jobs = (
        "approx_similar_profiles",
        "approx_similar_resumes",
        "shortlist_candidates",
        "fidelity_check",
    )
    script = f"""
        import sys
        sys.path.insert(0, {str(Path(mergewright.__file__).parents[1])!r})
        from mergewright.cli import main
        for job in {jobs!r}:
            main(["run", job, "--data", {str(data_root / "sf0.001")!r}, "--output", job])"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", dedent(script)],
        cwd=tmp_path,
        env=environment,
        check=True,
    )
    assert all((tmp_path / job / "_SUCCESS").exists() for job in jobs)
