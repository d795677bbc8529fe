"""Metadata-only refresh that regenerates manifest field lists from file headers and current column descriptions.

Spark joins resources to headers and descriptions. Each manifest is then rewritten in Python, because all other
properties, including unknown ones, must be preserved. Data files are not modified.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paygrain.functions import csv_text
from paygrain.operators.frames import with_materialized_columns, union_all
from paygrain.operators.joins import lookup_join
from paygrain.operators.sizing import arrow_batches_of, repartition_if_small
from paygrain.operators.workers import ship_library
from paygrain.quality.bundles import manifest_resources
from paygrain.sources.files import write_parquet

NEW_FIELD_TYPE = "string"
# Manifests and headers use several times more memory as Python objects than they do in Arrow.
BATCH_BYTES = 256 * 2**10

# `added` has one entry per resource: an is-new flag for each field if the resource was rewritten, otherwise null.
_REWRITTEN_SCHEMA = pa.schema(
    {
        "bundle_id": pa.int64(),
        "manifest_json": pa.string(),
        "added": pa.list_(pa.list_(pa.bool_())),
    }
)


def regenerate_manifests(
    manifests: DataFrame,
    bundle_files: DataFrame,
    column_docs: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write regenerated manifests to `<output_dir>/manifests` and return the rewritten fields from that output.

    Fields are matched by name and keep their existing properties, but `column_docs` descriptions take precedence.
    `<output_dir>/findings` lists unreadable manifests, resources without a usable header, and undocumented columns.
    """
    ship_library(manifests.sparkSession)
    parsed = with_materialized_columns(
        repartition_if_small(manifests),
        paths=manifest_resources(F.col("manifest_json"))["path"],
    )
    declared_paths = parsed.select(
        "bundle_id", F.explode(F.array_distinct("paths")).alias("path")
    )
    headers = _with_descriptions(
        declared_paths.join(_extract_headers(bundle_files), ["bundle_id", "path"]),
        column_docs,
    )
    headers_by_bundle = headers.groupBy("bundle_id").agg(
        F.collect_list(F.struct("path", "names", "docs")).alias("headers")
    )
    inputs = manifests.select("bundle_id", "manifest_json").join(
        headers_by_bundle, "bundle_id", "left"
    )
    with arrow_batches_of(manifests.sparkSession, BATCH_BYTES):
        rewritten = write_parquet(
            inputs.mapInArrow(_rewrite_batches, from_arrow_schema(_REWRITTEN_SCHEMA)),
            output_dir,
            "manifests",
        )

    resources = _read_resources(rewritten)
    fields = _read_fields(resources)
    findings = {
        "unreadable_manifest": manifests.join(
            rewritten, "bundle_id", "left_anti"
        ).select("bundle_id"),
        "skipped_resource": resources.where(F.col("added").isNull()).select(
            "bundle_id", "path"
        ),
        "undocumented_column": fields.where(F.col("description") == "").select(
            "bundle_id", "path", "field_name"
        ),
    }
    all_findings = union_all(
        df.withColumn("finding", F.lit(finding)) for finding, df in findings.items()
    )
    write_parquet(all_findings, output_dir, "findings")
    return fields


def _extract_headers(bundle_files: DataFrame) -> DataFrame:
    header = csv_text.header_line(F.col("first_line"))
    names = F.transform(
        csv_text.split_fields(header),
        lambda field: F.coalesce(csv_text.unquote(field), F.lit("")),
    )
    parsed = with_materialized_columns(bundle_files.where(header != ""), names=names)
    return parsed.where(F.col("names").isNotNull()).select(
        "bundle_id", F.col("file_name").alias("path"), "names"
    )


def _with_descriptions(headers: DataFrame, column_docs: DataFrame) -> DataFrame:
    documented_columns = column_docs.where(F.col("description") != "")
    grouped_by_path = documented_columns.groupBy(
        F.concat("resource_name", F.lit(".csv")).alias("path")
    )
    docs = grouped_by_path.agg(
        F.collect_list(F.array("field_name", "description")).alias("docs")
    )
    return lookup_join(headers, docs, ["path"], "left")


def _rewrite_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(filter(None, map(_rewrite_manifest, batch.to_pylist()))),
            _REWRITTEN_SCHEMA,
        )


def _rewrite_manifest(bundle: dict) -> dict | None:
    """Return a `_REWRITTEN_SCHEMA` row, or None if the manifest is not a JSON object with a resources array."""
    try:
        manifest = json.loads(bundle["manifest_json"] or "")
        json.dumps(manifest, allow_nan=False)
    except (ValueError, RecursionError):
        return None
    if (resources := _get_typed_member(manifest, "resources", list)) is None:
        return None
    headers_by_path = {header["path"]: header for header in bundle["headers"] or ()}
    resource_headers = (
        (resource, headers_by_path.get(_get_typed_member(resource, "path", str)))
        for resource in resources
    )
    added = [
        header and _rewrite_fields(resource, header)
        for resource, header in resource_headers
    ]
    return {
        "bundle_id": bundle["bundle_id"],
        "manifest_json": json.dumps(manifest, indent=2),
        "added": added,
    }


def _rewrite_fields(resource: dict, header: dict) -> list[bool]:
    """Replace a resource's fields in place and return whether each field is new."""
    schema = _get_typed_member(resource, "schema", dict) or {}
    docs = dict(header["docs"] or ())
    existing_fields = {
        _get_typed_member(field, "name", str): field
        for field in reversed(_get_typed_member(schema, "fields", list) or ())
    }

    def build_field(name: str) -> dict:
        existing = existing_fields.get(name, {})
        description = docs.get(name) or existing.get("description") or ""
        return existing | {
            "name": name,
            "description": description,
            "type": existing.get("type") or NEW_FIELD_TYPE,
        }

    resource["schema"] = schema | {
        "fields": [build_field(name) for name in header["names"]]
    }
    return [name not in existing_fields for name in header["names"]]


def _get_typed_member(value: object, key: str, kind: type):
    """Return the member `key` of a JSON object if it is an instance of `kind`, otherwise None."""
    return (
        value[key]
        if isinstance(value, dict) and isinstance(value.get(key), kind)
        else None
    )


def _read_resources(manifests: DataFrame) -> DataFrame:
    exploded = manifests.select(
        "*",
        F.posexplode(manifest_resources(F.col("manifest_json"))).alias(
            "place", "resource"
        ),
    )
    return exploded.select(
        "bundle_id",
        (F.col("place") + 1).alias("resource_no"),
        "resource.path",
        "resource.schema.fields",
        F.get("added", "place").alias("added"),
    )


def _read_fields(resources: DataFrame) -> DataFrame:
    exploded = resources.where(F.col("added").isNotNull()).select(
        "*", F.posexplode("fields").alias("place", "field")
    )
    return exploded.select(
        "bundle_id",
        "resource_no",
        (F.col("place") + 1).alias("field_no"),
        "path",
        F.col("field.name").alias("field_name"),
        "field.description",
        F.get("added", "place").alias("added"),
    )
