"""An incremental search index: only new or changed documents are embedded, then assigned to the existing cells."""

import logging
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyrail.functions.embedding import HASHING_EMBEDDER, Embedder
from tallyrail.functions.expressions import case_when
from tallyrail.functions.matrices import to_lists, to_matrix
from tallyrail.operators.bloom import apply_bloom_filter
from tallyrail.operators.cell_index import CellIndex, RecallTarget
from tallyrail.operators.frames import fits_broadcast, repartition_small_input
from tallyrail.operators.joins import materialize_unless_small
from tallyrail.operators.nearest import TextVectors, Vectors
from tallyrail.sources.revisions import Revisions
from tallyrail.sources.scratch import materialize
from tallyrail.sources.stored import Versions

log = logging.getLogger(__name__)

DEFAULT_TOP_K = 8
RECALL_SAMPLE_SIZE = 256
TARGET_RECALL = 0.95
EXCERPT_CHARS = 200

# Compact the manifest to remove stale rows after this many refreshes.
_MAX_MANIFEST_STEPS = 32
_CHANGE_KIND = case_when(
    [
        ("embedded_in IS NULL", "'added'"),
        ("is_current IS NULL", "'removed'"),
        ("digest <=> new_digest", "'unchanged'"),
    ],
    "'changed'",
)


class RefreshResult(NamedTuple):
    """The ``change_kind`` of each ``id``, the ``counts`` by kind, and the number of documents stored after a refresh."""

    changes: DataFrame
    counts: Counter[str]
    n_stored: int


class CorpusIndex:
    """A :class:`CellIndex` with a manifest of each indexed document's digest. Both are updated in a single commit."""

    def __init__(
        self, spark: SparkSession, path: str, embedder: Embedder = HASHING_EMBEDDER
    ):
        self.spark = spark
        self.path = str(path)
        self.embedder = embedder

    def refresh(
        self,
        corpus: DataFrame,
        k: int = DEFAULT_TOP_K,
        sample_size: int = RECALL_SAMPLE_SIZE,
        label: str | None = None,
    ) -> RefreshResult:
        """Sync the index with ``corpus``, a DataFrame of unique IDs and their texts. The first refresh builds the index.

        Change detection compares only digests, so it shuffles no text. An interrupted refresh leaves the index intact,
        and a refresh with no changes writes nothing. Whenever cells are fitted, top-``k`` search is tuned on
        question-sized excerpts of ``sample_size`` documents, so the real questions never leak into tuning.
        """
        corpus = corpus.toDF("id", "text")
        previous_commit = Versions(self.spark, self.path).latest()
        manifest = self._manifest(corpus.select("id"), previous_commit)
        run_no = previous_commit["run_no"] + 1 if previous_commit else 1
        current_digests = corpus.selectExpr(
            "id", "unhex(sha2(text, 256)) AS new_digest", "true AS is_current"
        )
        joined_digests = current_digests.join(manifest.read(), "id", "full")
        changes = materialize(
            joined_digests.selectExpr(
                "id", "new_digest AS digest", f"{_CHANGE_KIND} AS change_kind"
            )
        )
        counts = Counter(dict(changes.groupBy("change_kind").count().collect()))

        if not previous_commit or counts.keys() - {"unchanged"}:
            upserts = changes.filter("change_kind IN ('added', 'changed')")
            upserts = materialize_unless_small(
                upserts.selectExpr("id", "digest", f"{run_no} AS embedded_in")
            )
            stale_entries = (
                changes.filter("change_kind IN ('removed', 'changed')")
                if previous_commit
                else None
            )
            manifest = manifest.change(upserts, stale_entries)
            if len(manifest.steps) > _MAX_MANIFEST_STEPS:
                manifest = manifest.restart(manifest.read())
            metadata = {"manifest": manifest.steps, "run_no": run_no, "label": label}
            recall_target = RecallTarget(
                TARGET_RECALL,
                k,
                self._vectors(_sample_excerpts(corpus, sample_size)),
                sample_size,
            )
            if previous_commit:
                texts = (
                    corpus
                    if fits_broadcast(upserts)
                    else apply_bloom_filter(corpus, "id", upserts, upserts.count())
                )
                new_vectors = self._vectors(
                    repartition_small_input(texts.join(upserts, "id", "left_semi"))
                )
                CellIndex(self.spark, self.path).update(
                    new_vectors, stale_entries, recall_target, **metadata
                )
            else:
                CellIndex.build(
                    self._vectors(repartition_small_input(corpus)),
                    self.path,
                    target=recall_target,
                    **metadata,
                )
        n_stored = self.documents().count()
        log.info(
            "The index at %s holds %d documents: %s",
            self.path,
            n_stored,
            dict(sorted(counts.items())),
        )
        return RefreshResult(changes.drop("digest"), counts, n_stored)

    def documents(self) -> DataFrame:
        """Return each stored document's ``id``, ``digest`` and ``embedded_in`` (the refresh that last embedded it)."""
        ids = CellIndex(self.spark, self.path).members().select("id")
        return self._manifest(ids, Versions(self.spark, self.path).required()).read()

    def entries(self) -> DataFrame:
        """Return each stored document's ``id``, ``embedding`` and ``embedded_in``.

        Documents with a zero vector are not assigned to any cell, and are returned with an all-zero embedding.
        """
        dimensions = self.embedder.dimensions

        def unpack_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = to_matrix(
                    batch["vector"].fill_null(bytes(8 * dimensions)), dimensions
                )
                yield batch.set_column(1, "embedding", to_lists(matrix))

        stored_documents = self.documents().join(
            CellIndex(self.spark, self.path).members(), "id", "left"
        )
        packed_vectors = Vectors(
            stored_documents.select("id", "vector", "embedded_in"), dimensions
        )
        return packed_vectors.map_batches(
            unpack_vectors,
            f"id {packed_vectors.id_type}, embedding array<double>, embedded_in int",
        )

    def search(self, questions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Return up to ``k`` documents for each (id, text) row of ``questions``, with the same schema as exact search."""
        return CellIndex(self.spark, self.path).search(self._vectors(questions), k)

    def _vectors(self, texts: DataFrame) -> TextVectors:
        return TextVectors.embedding(
            texts.toDF("id", "text"), "id", "text", self.embedder
        )

    def _manifest(self, ids: DataFrame, commit: dict | None) -> Revisions:
        schema = f"id {ids.schema['id'].dataType.simpleString()}, digest binary, embedded_in int"
        return Revisions(
            self.spark,
            f"{self.path}/manifest",
            schema,
            "id",
            commit["manifest"] if commit else (),
        )


def _sample_excerpts(corpus: DataFrame, sample_size: int) -> DataFrame:
    excerpt_expr = f"substr(text, greatest(1, (length(text) - {EXCERPT_CHARS}) DIV 2), {EXCERPT_CHARS}) AS excerpt"
    return (
        corpus.selectExpr("xxhash64(id) AS lot", excerpt_expr)
        .orderBy("lot")
        .limit(sample_size)
    )
