"""Upserts into a Parquet table with one row per key, at a cost proportional to the changed rows."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from riskloom.functions.sql_text import quote
from riskloom.sources import files

MAX_VERSIONS = 8


class KeyedTable:
    """A merge-on-read table: changed rows in ``<path>/versions``, and manifests of active versions.

    An upsert writes its rows as a new version and then commits a new manifest, so an interrupted
    upsert leaves the table unchanged. Reads merge the active versions. Once there are more than
    `MAX_VERSIONS`, the latest are compacted into one, together with older ones of a similar size;
    the whole table is rewritten only after its changes add up to half its size.

    Files are never modified or deleted, so readers get snapshot isolation. `superseded` lists what
    a retention job may delete. Concurrent writers are not supported.

    A column listed in `merge` is computed with that SQL aggregate over a key's versions; every
    other column takes its latest value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.merge = merge or {}

    def exists(self) -> bool:
        return self._manifest() is not None

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current snapshot. `key_filter` may filter by key before versions are merged."""
        if (manifest := self._manifest()) is None:
            raise FileNotFoundError(self.path)
        return self._merged(
            manifest["versions"], StructType.fromJson(manifest["schema"]), key_filter
        )

    def upsert(self, changes: DataFrame, tag: int | None = None) -> None:
        """Upsert `changes`, which must have one row per key. `tag` is an idempotency key."""
        current = self._manifest() or {"number": 0, "tags": [], "versions": []}
        if tag in current["tags"]:
            return
        schema = (
            StructType.fromJson(current["schema"])
            if current["versions"]
            else changes.schema
        )
        versions = [*current["versions"], self._write(changes.to(schema.toNullable()))]
        if len(versions) > MAX_VERSIONS:
            to_compact = versions[-2:]
            for candidate in reversed(versions[:-2]):
                if candidate["bytes"] > 2 * sum(
                    version["bytes"] for version in to_compact
                ):
                    break
                to_compact.insert(0, candidate)
            versions[-len(to_compact) :] = [
                self._write(self._merged(to_compact, schema))
            ]

        number = current["number"] + 1
        schema_json = schema.jsonValue()
        tags = current["tags"] if tag is None else [*current["tags"], tag]
        manifest = {
            "number": number,
            "tags": tags,
            "schema": schema_json,
            "versions": versions,
        }
        files.publish_text(
            self.spark, self._manifest_path(number), json.dumps(manifest)
        )

    def superseded(self) -> list[str]:
        """List version directories not in the current manifest. Call only between upserts."""
        active = {
            version["name"] for version in (self._manifest() or {}).get("versions", [])
        }
        names = files.list_names(self.spark, f"{self.path}/versions")
        return [f"{self.path}/versions/{name}" for name in names if name not in active]

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/manifests/{number:012}"

    def _manifest(self) -> dict | None:
        """Find the latest manifest by exponential search, which relies on consecutive numbering."""
        path, latest, step = self._manifest_path, 0, 1
        while files.exists(self.spark, path(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step * files.exists(self.spark, path(latest + step))
        return json.loads(files.read_text(self.spark, path(latest))) if latest else None

    def _write(self, rows: DataFrame) -> dict:
        """Write a new version, rebalanced into suitably sized files that are each sorted by key."""
        name = uuid.uuid4().hex
        path = f"{self.path}/versions/{name}"
        rows.hint("rebalance", *self.keys).sortWithinPartitions(
            *self.keys
        ).write.parquet(path)
        return {"name": name, "bytes": files.size_in_bytes(self.spark, path)}

    def _merged(
        self,
        versions: Sequence[dict],
        schema: StructType,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        version_paths = [
            f"{self.path}/versions/{version['name']}" for version in versions
        ]
        scans = [
            self.spark.read.schema(schema)
            .parquet(path)
            .withColumn("_version", lit(index))
            for index, path in enumerate(version_paths)
        ]
        df = key_filter(reduce(DataFrame.union, scans))
        if len(scans) > 1:
            agg_exprs = [
                expr(self.merge.get(name, f"max_by({quote(name)}, _version)")).alias(
                    name
                )
                for name in df.drop(*self.keys).columns
            ]
            df = df.groupBy(*self.keys).agg(*agg_exprs)
        return df.select(*map(quote, schema.names))
