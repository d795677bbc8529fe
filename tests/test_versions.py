"""Tests for releasing a version from a CSV and regenerating manifests. Names and data errors are synthetic."""

import json
import shutil

import pytest

from paygrain import cli
from paygrain.plans import manifest_refresh
from paygrain.plans.manifest_refresh import regenerate_manifests
from tests.tables import make_df, collect_sorted_rows

SOURCE = 'Position,Gross\nTEACHER; COACH,"$80,000"\n"CLERK\nB 204",$100\nCOACH,$5\nCOOK,N/A\nAIDE;,$7\n'


@pytest.fixture(scope="module")
def released(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("versions")
    source_path = base_dir / "payroll.csv"
    build_dir = base_dir / "build"
    versions_dir = base_dir / "versions"
    source_path.write_text(SOURCE)
    assert (
        cli.main(
            [
                "refresh",
                str(source_path),
                str(build_dir),
                "--single-file",
                "--set-aside-faulty",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "release",
                str(source_path),
                str(build_dir),
                str(versions_dir),
                "--note",
                "first",
            ]
        )
        == 0
    )
    return source_path, build_dir, versions_dir


def test_release_reports_failed_check_and_leaves_versions_unchanged(
    spark, released, capsys
):
    paths_before = set(released[2].rglob("*"))
    assert (
        cli.main(
            [
                "release",
                *map(str, released),
                "--note",
                "second",
                "--expected-employees",
                "9",
            ]
        )
        == 1
    )
    assert "failed checks: row_count" in capsys.readouterr().err
    assert set(released[2].rglob("*")) == paths_before


def test_regenerate_manifests_syncs_fields_with_headers_and_preserves_other_metadata(
    spark, tmp_path
):
    old_fields = [
        {"name": "pay", "description": "Old.", "type": "numeric", "unit": "$"},
        {"name": "pay"},
        {"name": "gone"},
    ]
    schema = {"fields": old_fields, "key": 1}
    resources = [
        {"path": "broken.csv", "schema": None},
        None,
        {"path": "roles.csv", "schema": schema},
    ]
    manifest = {
        "title": "É",
        "isPrivate": False,
        "more": [1.5, None],
        "resources": [*resources, {"path": "b.csv"}],
    }
    manifest_texts = [
        json.dumps(manifest),
        '{"resources": [',
        None,
        '{"resources": {}}',
        '{"resources": [], "a": NaN}',
    ]
    headers = [
        (0, "roles.csv", '\ufeffpay,"role",,Pay,pay'),
        (0, "broken.csv", 'a"b'),
        (0, "b.csv", "role"),
    ]
    column_docs_df = make_df(
        spark, "column_docs", [("roles", "role", "The job."), ("roles", "pay", "")]
    )

    def run_regeneration(manifests_df, subdir: str):
        fields_df = regenerate_manifests(
            manifests_df,
            make_df(spark, "bundle_files", headers),
            column_docs_df,
            tmp_path / subdir,
        )
        return collect_sorted_rows(
            fields_df.drop("bundle_id", "path")
        ), spark.read.parquet(str(tmp_path / subdir / "manifests"))

    field_rows, stored_df = run_regeneration(
        make_df(
            spark,
            "bundle_manifests",
            [(i, 1, text) for i, text in enumerate(manifest_texts)],
        ),
        "a",
    )
    assert field_rows == [
        (3, 1, "pay", "Old.", False),
        (3, 2, "role", "The job.", True),
        (3, 3, "", "", True),
        (3, 4, "Pay", "", True),
        (3, 5, "pay", "Old.", False),
        (4, 1, "role", "", True),
    ]
    (manifest_json,) = (row.manifest_json for row in stored_df.collect())
    new_manifest = json.loads(manifest_json)
    assert new_manifest | {"resources": new_manifest["resources"][:2]} == manifest | {
        "resources": resources[:2]
    }
    assert (
        new_manifest["resources"][2]["schema"]["key"] == 1
        and new_manifest["resources"][2]["schema"]["fields"][0] == old_fields[0]
    )
    finding_counts_df = (
        spark.read.parquet(str(tmp_path / "a" / "findings")).groupBy("finding").count()
    )
    assert collect_sorted_rows(finding_counts_df) == [
        ("skipped_resource", 2),
        ("undocumented_column", 3),
        ("unreadable_manifest", 4),
    ]
    assert run_regeneration(stored_df, "b")[1].first().manifest_json == manifest_json


def test_regenerate_manifests_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    def rewrite_batches_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > 2**20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from manifest_refresh._rewrite_batches([batch])

    monkeypatch.setattr(
        manifest_refresh, "_rewrite_batches", rewrite_batches_with_size_check
    )
    manifest_json = json.dumps(
        {"description": "x" * 5000, "resources": [{"path": "roles.csv"}]}
    )
    manifests_df = make_df(
        spark, "bundle_manifests", [(i, 1, manifest_json) for i in range(2000)]
    )
    headers_df = make_df(
        spark, "bundle_files", [(i, "roles.csv", "role") for i in range(2000)]
    )
    original_max_batch_bytes = spark.conf.get(
        "spark.sql.execution.arrow.maxBytesPerBatch"
    )
    fields_df = regenerate_manifests(
        manifests_df, headers_df, make_df(spark, "column_docs", []), tmp_path
    )
    assert collect_sorted_rows(fields_df.select("bundle_id", "field_name")) == [
        (i, "role") for i in range(2000)
    ]
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_batch_bytes
    )
