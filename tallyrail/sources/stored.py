"""Versioned outputs with atomic commits.

Data is written to a new directory, and a small numbered commit file then lists the active directories. If a job fails
before committing, the previous version stays current. Nothing is ever deleted: directories that the latest commit
doesn't reference are left to the storage retention policy.
"""

import bisect
import json
import uuid
from collections.abc import Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyrail.operators.duplicates import top_n_per_group
from tallyrail.operators.frames import collect_at_most, literal_frame, union_all
from tallyrail.sources.files import Location

# An upsert that would exceed this many change sets compacts the table to keep reads cheap.
MAX_CHANGE_SETS = 8
MAX_PARTITIONS = 1_000_000
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Preserve null fields and microsecond timestamp precision in JSON output.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Versions:
    """The commit log for an output location. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._commits = Location(spark, f"{path}/_commits")

    def exists(self) -> bool:
        return self._commit_file(1).exists()

    def latest(self) -> dict[str, Any] | None:
        version = self._latest_number()
        return json.loads(self._commit_file(version).read_text()) if version else None

    def required(self) -> dict[str, Any]:
        commit = self.latest()
        if commit is None:
            raise FileNotFoundError(
                f"No finished output at {self.path}: run the job that writes it first"
            )
        return commit

    def label(self) -> str | None:
        """Return the latest commit's label, which a restarted job uses to detect completed work."""
        return (self.latest() or {}).get("label")

    def commit(self, **metadata: Any) -> None:
        temp_file = self._commits / f"{uuid.uuid4().hex}.draft"
        temp_file.write_json(metadata)
        temp_file.publish_as(self._commit_file(self._latest_number() + 1))

    @staticmethod
    def new_folder() -> str:
        return f"version=v{uuid.uuid4().hex}"

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version:010}.json"

    def _latest_number(self) -> int:
        """Find the latest commit number by exponential search.

        Commit numbers are contiguous, so there is no need to list the many commit files that a stream produces.
        """
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect.bisect(
            candidates, False, key=lambda v: not self._commit_file(v).exists()
        )


class StoredTable(Versions):
    """A Parquet, JSON Lines or text table that supports full overwrite, partition overwrite and upsert."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        super().__init__(spark, path)
        self.file_format = file_format

    def read(self) -> DataFrame:
        return self._read(self.required())

    def replace(
        self,
        rows: DataFrame,
        *,
        label: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame that reads the new version."""
        commit = {
            "schema": rows.schema.jsonValue(),
            "folders": [self._write(rows, partition_by)],
            "changes": [],
        }
        self.commit(**commit, label=label)
        return self._read(commit)

    def replace_partitions(
        self,
        rows: DataFrame,
        column: str,
        *subpartition_columns: str,
        also: DataFrame | None = None,
    ) -> None:
        """Overwrite the ``column`` partitions present in ``rows``, leaving other partitions unchanged.

        ``also`` contains additional partition values to overwrite. Those not present in ``rows`` end up empty.
        """
        version_folder = self._write(rows, [column, *subpartition_columns])
        partitions = self._partitions((self.latest() or {}).get("folders", []))
        if partitions and also is not None:
            for (value,) in collect_at_most(
                also.selectExpr(f"string({column})").distinct(), MAX_PARTITIONS
            ):
                partitions.pop(value or _NULL_PARTITION, None)
        partitions |= self._partitions([version_folder])
        self.commit(
            schema=rows.schema.jsonValue(),
            folders=[partitions[name] for name in sorted(partitions)],
            changes=[],
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        *,
        remove_if: str = "false",
        label: str | None = None,
    ) -> None:
        """Insert or update by ``key``, which must be unique in ``rows``. Rows matching ``remove_if`` are deleted.

        Only the changes are written; :meth:`read` merges them with the existing rows.
        """
        commit = self.latest()
        if commit is None:
            self.replace(rows.filter(f"NOT ({remove_if})"), label=label)
            return
        folder = self._write(rows.selectExpr("*", f"{remove_if} AS _removed"))
        commit |= {
            "changes": [*commit["changes"], folder],
            "key": list(key),
            "label": label,
        }
        if len(commit["changes"]) > MAX_CHANGE_SETS:
            self.replace(self._read(commit), label=label)
        else:
            self.commit(**commit)

    def _partitions(self, folders: list[str]) -> dict[str, str]:
        """Map partition values to their directories, searching ``folders`` and their immediate children."""
        partition_folders = [folder for folder in folders if "/" in folder]
        for version_folder in (folder for folder in folders if "/" not in folder):
            names = Location(self.spark, f"{self.path}/{version_folder}").names()
            partition_folders += [
                f"{version_folder}/{name}" for name in names if "=" in name
            ]
        return {
            unquote(folder.split("/")[1].partition("=")[2]): folder
            for folder in partition_folders
        }

    def _write(
        self, rows: DataFrame, partition_by: str | list[str] | None = None
    ) -> str:
        folder = self.new_folder()
        options = _JSON_OPTIONS if self.file_format == "json" else {}
        rows.write.save(
            f"{self.path}/{folder}",
            self.file_format,
            partitionBy=partition_by,
            **options,
        )
        return folder

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return literal_frame(self.spark, [], schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.load(
            paths, self.file_format, schema, basePath=self.path
        ).selectExpr(*schema.names)

    def _read(self, commit: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        base = self._load(commit["folders"], schema)
        if not commit["changes"]:
            return base
        change_schema = StructType(list(schema)).add("_removed", "boolean")
        changes = union_all(
            self._load([folder], change_schema).selectExpr("*", f"{age} AS _age")
            for age, folder in enumerate(reversed(commit["changes"]))
        )
        latest_changes = (
            top_n_per_group(changes, commit["key"], "_age", 1, "_rank")
            if len(commit["changes"]) > 1
            else changes
        )
        unchanged = base.join(
            changes,
            [base[name].eqNullSafe(changes[name]) for name in commit["key"]],
            "left_anti",
        )
        return unchanged.union(
            latest_changes.filter("NOT _removed").selectExpr(*schema.names)
        )
