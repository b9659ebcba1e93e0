"""Tables stored as change logs, so write cost scales with the size of the change rather than the table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyrail.functions.expressions import named_columns
from tallyrail.operators.frames import literal_frame
from tallyrail.sources.stored import Versions


@dataclass(frozen=True)
class Revisions:
    """A merge-on-read table defined by ``steps``. Each step deletes rows by ``key`` and then inserts new rows.

    A step only writes new directories. It takes effect when the caller commits ``steps``, so several tables can be
    updated atomically.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    steps: Sequence[dict[str, str]] = ()
    partition_by: str | None = None

    def change(
        self, added: DataFrame | None = None, removed: DataFrame | None = None
    ) -> "Revisions":
        """Append a step to the change log. ``removed`` contains the keys to delete."""
        step = {}
        folder = f"step={len(self.steps)}/{Versions.new_folder()}"
        if removed is not None:
            removed.select(self.key).write.parquet(f"{self.path}/removed/{folder}")
            step["removed"] = folder
        if added is not None:
            added.write.parquet(
                f"{self.path}/added/{folder}", partitionBy=self.partition_by
            )
            step["added"] = folder
        return replace(self, steps=[*self.steps, step])

    def restart(self, df: DataFrame) -> "Revisions":
        """Start a new change log with ``df`` as its only step."""
        return replace(self, steps=()).change(df)

    def read(self) -> DataFrame:
        df = self.history()
        if any("removed" in step for step in self.steps):
            deletes = self._load(
                "removed", df.select(self.key).schema.toDDL(), self.steps
            )
            latest_deletes = deletes.groupBy(*named_columns(_key=self.key)).agg(
                *named_columns(_removed_in="max(step)")
            )
            df = df.join(
                latest_deletes,
                expr(f"{self.key} <=> _key AND step < _removed_in"),
                "left_anti",
            )
        return df.drop("step")

    def history(self) -> DataFrame:
        """Return all inserted rows, including those later deleted, with their ``step`` number."""
        return self._load("added", self.schema, self.steps)

    def last_added(self) -> DataFrame:
        return self._load("added", self.schema, self.steps[-1:]).drop("step")

    def _load(
        self, kind: str, schema: str, steps: Sequence[dict[str, str]]
    ) -> DataFrame:
        paths = [f"{self.path}/{kind}/{step[kind]}" for step in steps if kind in step]
        schema = f"{schema}, step int"
        if not paths:
            return literal_frame(self.spark, [], schema)
        return self.spark.read.load(
            paths, "parquet", schema, basePath=f"{self.path}/{kind}"
        ).drop("version")
