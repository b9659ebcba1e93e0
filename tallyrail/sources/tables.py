"""Readers that load the input tables with their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyrail.catalog import BUSINESS_TABLES, FEED_KEYS, SCHEMAS
from tallyrail.functions.expressions import any_of
from tallyrail.functions.periods import month_overlaps, in_time_range
from tallyrail.operators.duplicates import deduplicate_rows
from tallyrail.operators.id_sets import distinct_ids
from tallyrail.sources.files import Location
from tallyrail.sources.stored import StoredTable

MAX_BYTES_PER_BATCH = 64 << 30
# Optional partition column for payments: the first day of the payment's calendar month.
MONTH_COLUMN = "month_start"
_NO_REPEATS = "_NO_REPEATS"


@dataclass(frozen=True)
class Tables:
    """An input directory with one Parquet file or subdirectory per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def landed(self, name: str) -> DataFrame:
        """Read the raw table, including duplicates."""
        df = self._stored(name)
        return df.drop(MONTH_COLUMN) if name == "payments" else df

    def payments_during(self, date_ranges: Sequence[tuple[date, date]]) -> DataFrame:
        """Read the raw payments in any of the half-open date ranges, pruning month partitions if present."""
        df = self._stored("payments")
        if MONTH_COLUMN in df.columns:
            df = df.filter(
                any_of(month_overlaps(MONTH_COLUMN, *bounds) for bounds in date_ranges)
            ).drop(MONTH_COLUMN)
        return df.filter(
            any_of(in_time_range("transaction_ts", *bounds) for bounds in date_ranges)
        )

    def version(self, *names: str) -> str:
        """Return a hash that changes when any file in these tables is added, replaced or removed. Reads no rows."""
        files = self.spark.read.load(
            [self.path(name) for name in names],
            "binaryFile",
            recursiveFileLookup="true",
        )
        fingerprint = files.selectExpr(
            "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
        )
        return fingerprint.first()[0]

    def may_repeat(self, name: str) -> bool:
        """Return whether the table needs deduplication on read, which requires a shuffle."""
        return (
            name in FEED_KEYS
            and not Location(self.spark, f"{self.folder}/{_NO_REPEATS}").exists()
        )

    def declare_no_repeats(self) -> None:
        """Write a marker file telling readers that the tables in this directory have no duplicates."""
        Location(self.spark, f"{self.folder}/{_NO_REPEATS}").write_text("")

    def once(self, name: str, *columns: str, where: str | None = None) -> DataFrame:
        """Read and deduplicate a table. ``columns`` are SQL expressions; a feed's key columns are prepended.

        The filter and projection are applied first, so deduplication shuffles only the data the caller needs.
        """
        df = self.landed(name)
        key_columns = FEED_KEYS.get(name, ())
        if where:
            df = df.filter(where)
        if columns:
            df = df.selectExpr(*key_columns, *columns)
        return self.without_repeats(name, df)

    def without_repeats(self, name: str, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``, which must be derived from the raw table and include its key."""
        if not self.may_repeat(name):
            return df
        if name in BUSINESS_TABLES:
            return deduplicate_rows(df, BUSINESS_TABLES[name].key, self.landed(name))
        return df.distinct()

    def keys(self, name: str) -> DataFrame:
        """Return the distinct primary keys of a business table."""
        df = self.landed(name)
        key = BUSINESS_TABLES[name].key
        return distinct_ids(df, key) if self.may_repeat(name) else df.selectExpr(key)

    def stream(
        self, name: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        """Read the table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        # By default Spark skips files over a week older than the newest one, which could drop a restored backlog.
        reader = reader.option("maxFileAge", "36500d")
        # The file source rejects a literal path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))


@dataclass(frozen=True)
class MonthlyTables(Tables):
    """Input tables whose payments are read from the deduplicated, month-partitioned ``store``."""

    store: str

    def path(self, name: str) -> str:
        return self.store if name == "payments" else super().path(name)

    def may_repeat(self, name: str) -> bool:
        return name != "payments" and super().may_repeat(name)

    def _stored(self, name: str) -> DataFrame:
        return (
            StoredTable(self.spark, self.store).read()
            if name == "payments"
            else super()._stored(name)
        )
