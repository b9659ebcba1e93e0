"""Merkle tree manifest for a dataset, with a single root hash and a compact inclusion proof for each row.

Every row is a leaf, including duplicates. Within a group (e.g. a language), leaves are sorted by id, nulls last with
ties broken by digest, and hashed into a subroot. Subroots are sorted by group, nulls first, and hashed into the root.
Text is scanned once and never shuffled. Trees are stored in the :mod:`postorder_log` format.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)

from tallyrail.llm.columns import column
from tallyrail.llm.postorder_log import (
    PostorderLog,
    root_from_proof,
    number_leaves,
    verify_consistency,
)
from tallyrail.llm.workers import configure_arrow_batch_size
from tallyrail.operators.joins import join_dimension, materialize_unless_small
from tallyrail.sources.scratch import materialize, new_scratch_path
from tallyrail.sources.stored import Versions

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of ``fields``, each encoded as ``<bytes>:<text>``. Null is ``-``, so it differs from empty."""
    texts = (column(name).cast("string") for name in fields)
    framed = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*framed), 256)


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling hashes, concatenated in leaf-to-root order."""
    return sha2(array_join(proof["sibling"], ""), 256)


class _Layout(NamedTuple):
    fields: list[str]
    id_column: str
    group_column: str

    def digests(self, docs: DataFrame, *cols: Column) -> DataFrame:
        return docs.select(
            *cols,
            column(self.id_column).alias("doc_id"),
            leaf_digest(self.fields).alias("digest"),
        )

    def numbered_leaves(self, docs: DataFrame) -> DataFrame:
        # Wrap the group in a struct to make the join key null-safe.
        tree = struct(column(self.group_column).alias("name")).alias("tree")
        return number_leaves(
            self.digests(docs, tree), asc_nulls_last("doc_id"), "digest"
        )


class Manifest:
    """The latest committed manifest at a path. ``root`` is None for an empty dataset."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = Versions(spark, path)
        metadata = self._versions.required()
        self.root: str | None = metadata["root"]
        self._layout = _Layout(*metadata["layout"])
        self._tables = metadata["tables"]
        self.group_log, self.root_log = self._log("group_log"), self._log("root_log")
        self._leaves, self._groups = (
            self._read(name).drop("delivery") for name in ("leaves", "groups")
        )

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        *,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        id_column: str = "doc_id",
        group_column: str = "lang",
    ) -> "Manifest":
        """Hash the ``fields`` columns of every row and atomically replace the manifest at ``path``."""
        versions = Versions(
            docs.sparkSession, path or new_scratch_path(docs.sparkSession, "manifest")
        )
        layout = _Layout(list(fields), id_column, group_column)
        return _commit_manifest(
            versions, layout, layout.numbered_leaves(docs), PostorderLog(), {}
        )

    def append(self, docs: DataFrame) -> "Manifest":
        """Append a batch of rows after each group's existing leaves and return the new manifest.

        If ids increase across batches, the result matches a full rebuild. Existing text is not reread, and only the
        last segment in each tier of a group's log is rewritten. This instance remains valid for the previous root, but
        only the latest manifest at a path can be appended to.
        """
        if self._versions.required()["tables"] != self._tables:
            raise ValueError(
                f"The manifest at {self._versions.path} has changed since it was opened"
            )
        offsets = materialize_unless_small(
            self.group_log.sizes().selectExpr("tree", "n_places AS n_before")
        )
        leaves = join_dimension(
            self._layout.numbered_leaves(docs),
            offsets,
            "tree",
            "left",
            spread_by=["place"],
        )
        offset_exprs = (
            f"{name} + coalesce(n_before, 0) AS {name}"
            for name in ("place", "n_places")
        )
        leaves = leaves.selectExpr("tree", "doc_id", "digest", *offset_exprs).to(
            self._leaves.schema
        )
        base_tables = {
            name: table
            for name, table in self._tables.items()
            if name.startswith(("leaves", "group_log"))
        }
        return _commit_manifest(
            self._versions, self._layout, leaves, self.group_log, base_tables
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify any subset of the dataset by recomputing the root from each row's digest and inclusion proof.

        Returns ``doc_id``, the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``, the recomputed
        ``folded_root``, and ``verified``, which is true if the roots match. Each row is matched to the first leaf with
        the same digest, falling back to the first with the same id. Unmatched rows have no proof and fail verification.
        """
        digests = materialize(
            self._layout.digests(docs).withColumn(
                "row_no", monotonically_increasing_id()
            )
        )
        leaves = self._leaves.selectExpr(
            "*", "struct(doc_id) AS id", "struct(tree, place, digest AS leaf) AS entry"
        )
        matched = keyed = digests.selectExpr("*", "struct(doc_id) AS id")
        for key in ("digest", "id"):
            first_leaves = leaves.groupBy(key).agg(F.min("entry").alias(f"by_{key}"))
            matched = join_dimension(
                matched,
                first_leaves,
                key,
                "left",
                spread_by=["row_no"],
                key_source=keyed,
            )
        matched = matched.selectExpr(
            "doc_id", "digest", "row_no", "coalesce(by_digest, by_id) AS entry"
        )
        proofs = self._with_proofs(
            materialize(matched.select("doc_id", "digest", "row_no", "entry.*")),
            "row_no",
        )
        recomputed = proofs.withColumn(
            "folded_root", root_from_proof(col("digest"), col("proof"))
        )
        verified_expr = "coalesce(folded_root = root, false) AS verified"
        return recomputed.selectExpr(
            "doc_id", "leaf", "subroot", "root", "proof", "folded_root", verified_expr
        )

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``, for ``root_from_proof``."""
        proofs = self._with_proofs(
            self._leaves.selectExpr("doc_id", "digest AS leaf", "tree", "place"),
            "place",
        )
        return proofs.select("doc_id", "leaf", "subroot", "root", "proof")

    def consistency_with(self, previous: "Manifest") -> DataFrame:
        """Check that this manifest is an append-only extension of each ``group`` in ``previous``.

        Returns ``consistent`` and the inputs needed to check it independently with ``verify_consistency``:
        ``earlier_subroot``, ``n_before``, ``subroot``, and one ``leaf`` with its ``proof``. Truncated or deleted groups
        have no proof and are inconsistent. No text is read.
        """
        snapshot = previous.group_log.sizes().join(previous.group_log.roots(), "tree")
        snapshot = materialize(
            snapshot.selectExpr(
                "tree", "digest AS earlier_subroot", "n_places AS n_before"
            )
        )
        last = self._leaves.join(
            snapshot.selectExpr("tree", "n_before - 1 AS place"), ["tree", "place"]
        )
        proofs = self.group_log.with_proofs(
            materialize(last.selectExpr("tree", "place", "digest AS leaf")), ["place"]
        )
        proof_columns = ("earlier_subroot", "n_before", "subroot", "leaf", "proof")
        consistent = verify_consistency(*map(col, proof_columns)).alias("consistent")
        groups = snapshot.join(
            proofs.withColumnRenamed("tree_root", "subroot"), "tree", "left"
        )
        return groups.select(
            col("tree.name").alias("group"), *proof_columns, consistent
        )

    def missing_from(self, docs: DataFrame) -> DataFrame:
        """Return the distinct ``doc_id`` and ``leaf`` of manifest rows that are missing or modified in ``docs``."""
        expected = self._leaves.select("doc_id", "digest").distinct()
        missing = expected.join(
            self._layout.digests(docs).select("digest").distinct(),
            "digest",
            "left_anti",
        )
        return missing.selectExpr("doc_id", "digest AS leaf")

    def _read(self, name: str) -> DataFrame:
        paths = [
            f"{self._versions.path}/{folder}/{name}"
            for folder in self._tables[name]["folders"]
        ]
        return self._versions.spark.read.schema(self._tables[name]["schema"]).parquet(
            *paths
        )

    def _log(self, prefix: str) -> PostorderLog:
        """Load the log stored under ``prefix``, keeping only the latest version of each segment."""

        def read_tier(name: str) -> DataFrame:
            segments = self._read(name)
            if len(self._tables[name]["folders"]) > 1:
                latest = (
                    segments.filter("delivery > 0")
                    .groupBy("tree", "segment")
                    .agg(F.max("delivery"))
                )
                is_outdated = expr(
                    "tree = _tree AND segment = _segment AND delivery < _latest"
                )
                segments = segments.join(
                    latest.toDF("_tree", "_segment", "_latest"),
                    is_outdated,
                    "left_anti",
                )
            return segments.drop("delivery")

        return PostorderLog(
            [read_tier(name) for name in self._tables if name.startswith(prefix)]
        )

    def _with_proofs(self, df: DataFrame, salt_column: str) -> DataFrame:
        root_proofs = self.root_log.with_proofs(self._groups, ["place"]).selectExpr(
            "grp AS tree", "proof"
        )
        proofs = self.group_log.with_proofs(
            df, [salt_column], root_proofs
        ).withColumnRenamed("tree_root", "subroot")
        return proofs.withColumn("root", lit(self.root).cast("string"))


def _commit_manifest(
    versions: Versions,
    layout: _Layout,
    leaves: DataFrame,
    log: PostorderLog,
    base: dict,
) -> Manifest:
    """Append ``leaves`` to the ``base`` tables, rebuild the tree over the subroots, and commit atomically."""
    spark = versions.spark
    folder = Versions.new_folder()
    tables = dict(base)
    batch_id = len(base["leaves"]["folders"]) if base else 0
    configure_arrow_batch_size(spark)

    def write(df: DataFrame, name: str) -> DataFrame:
        batch = df.withColumn("delivery", lit(batch_id))
        path = f"{versions.path}/{folder}/{name}"
        batch.write.parquet(path)
        tables[name] = {
            "schema": batch.schema.toDDL(),
            "folders": [*base.get(name, {}).get("folders", ()), folder],
        }
        return spark.read.schema(df.schema).parquet(path)

    subroots = log.extend(
        write(leaves, "leaves"), lambda tier, index: write(tier, f"group_log/{index}")
    ).roots()
    groups = write(
        number_leaves(subroots.selectExpr("0 AS tree", "tree AS grp", "digest"), "grp"),
        "groups",
    )
    root_row = (
        PostorderLog()
        .extend(groups, lambda tier, index: write(tier, f"root_log/{index}"))
        .roots()
        .first()
    )
    versions.commit(root=root_row and root_row.digest, layout=layout, tables=tables)
    return Manifest(spark, versions.path)
