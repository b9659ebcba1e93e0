"""Profile the business tables and generate the text documents that describe their schema to the assistant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tallyrail.catalog import BUSINESS_TABLES, Field, Table
from tallyrail.functions.expressions import named_columns
from tallyrail.operators.frames import literal_frame, union_all
from tallyrail.operators.id_sets import count_distinct_ids
from tallyrail.session import map_concurrently, run_concurrently
from tallyrail.sources.files import Location
from tallyrail.sources.scratch import new_scratch_path
from tallyrail.sources.tables import Tables

SAMPLE_ROWS = 3

_DESCRIPTION_SCHEMA = (
    "table_name string, row_count bigint, document string, sample_section string"
)


def count_null_patterns(tables: Tables, *, with_nulls: bool = True) -> DataFrame:
    """Return the deduplicated row count ``n_rows`` per ``table_name`` and ``nulls``, a bitmask of the null columns."""
    feeds, snapshots = [], []
    for name, table in BUSINESS_TABLES.items():
        null_bits = [
            f"if({column} IS NULL, {1 << position}, 0)"
            for position, column in enumerate(table.columns)
            if with_nulls
        ]
        rows = tables.landed(name).selectExpr(
            f"'{name}' AS table_name",
            f"{' + '.join(null_bits) or 0} AS nulls",
            *[f"{table.key} AS id"] * table.is_feed,
        )
        (feeds if table.is_feed else snapshots).append(rows)
    group_keys = ["table_name", "nulls"]
    snapshot_counts = (
        union_all(snapshots).groupBy(*group_keys).agg(*named_columns(n_rows="count(*)"))
    )
    return snapshot_counts.union(
        count_distinct_ids(union_all(feeds), "id", group_keys, "n_rows")
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the schema metadata, row count and null count for every column of the business tables."""
    column_metadata = literal_frame(
        spark,
        [
            (
                table.name,
                field.name,
                ordinal,
                field.data_type,
                ordinal == 1,
                field.nullable,
                field.parent,
            )
            for table in BUSINESS_TABLES.values()
            for ordinal, field in enumerate(table.fields, 1)
        ],
        """table_name string, column_name string, ordinal int, data_type string, is_primary_key boolean,
           declared_nullable boolean, references_table string""",
    )
    return (
        column_metadata.join(
            count_null_patterns(Tables(spark, folder)), "table_name", "left"
        )
        .groupBy(*column_metadata.columns)
        .agg(
            *named_columns(
                row_count="coalesce(sum(n_rows), 0)",
                null_count="coalesce(sum(n_rows * getbit(nulls, ordinal - 1)), 0)",
            )
        )
    )


def sample_rows(
    tables: Tables, table: Table, n: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Sample ``n`` distinct rows, reproducibly for a given seed. Takes the top n by key hash to avoid a full sort."""
    key_hash = expr(f"xxhash64({table.key}, {seed})")
    if not tables.may_repeat(table.name):
        return tables.landed(table.name).orderBy(key_hash).limit(n)
    sampled_keys = tables.keys(table.name).orderBy(key_hash).limit(n)
    return (
        tables.landed(table.name)
        .join(broadcast(sampled_keys), table.key, "left_semi")
        .distinct()
    )


def render_table_document(table: Table, row_count: int) -> str:
    """Render a table's row count, columns, and outgoing and incoming foreign keys as text."""

    def format_constraints(field: Field) -> str:
        if field.name == table.key:
            return "PRIMARY KEY, NOT NULL"
        return "NULL" if field.nullable else "NOT NULL"

    foreign_keys = sorted(
        (
            f"{child.name}.{field.name} -> {field.parent}.{BUSINESS_TABLES[field.parent].key}",
            child.name,
            field.parent,
        )
        for child in BUSINESS_TABLES.values()
        for field in child.foreign_keys
    )
    sections = [
        f"TABLE: {table.name}\nROW COUNT (at seed time): {row_count:,}",
        _render_section(
            "COLUMNS",
            [
                f"{field.name} ({field.data_type}) [{format_constraints(field)}]"
                for field in table.fields
            ],
        ),
        _render_section(
            "FOREIGN KEYS (this table -> other tables)",
            [fk for fk, source, _ in foreign_keys if source == table.name],
        ),
        _render_section(
            "REFERENCED BY (other tables -> this table)",
            [fk for fk, _, target in foreign_keys if target == table.name],
        ),
    ]
    return "\n\n".join(filter(None, sections))


def write_table_documents(tables: Tables, output: str, seed: int = 0) -> DataFrame:
    """Write ``<table>.txt`` for each business table. Only the counts and sample rows are collected to the driver."""
    spark = tables.spark
    sampled = union_all(
        sample_rows(tables, table, seed=seed).selectExpr(
            f"'{name}' AS table_name", f"{_row_text_expr(table)} AS item"
        )
        for name, table in BUSINESS_TABLES.items()
    )
    counts, samples = run_concurrently(
        spark,
        lambda: count_null_patterns(tables, with_nulls=False).collect(),
        sampled.collect,
    )
    row_counts = {row.table_name: row.n_rows for row in counts}

    def write_document(table: Table) -> tuple[str, int, str, str | None]:
        row_count = row_counts.get(table.name, 0)
        items = sorted(row.item for row in samples if row.table_name == table.name)
        document = render_table_document(table, row_count)
        sample_section = _render_section(f"SAMPLE ROWS ({len(items)})", items)
        Location(spark, f"{output}/{table.name}.txt").write_text(
            "\n\n".join(filter(None, [document, sample_section]))
        )
        return table.name, row_count, document, sample_section

    descriptions = map_concurrently(spark, write_document, BUSINESS_TABLES.values())
    return literal_frame(spark, descriptions, _DESCRIPTION_SCHEMA)


def table_documents_write(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Describe each business table in a text file: row count, columns, keys, incoming references and sample rows."""
    return write_table_documents(
        Tables(spark, folder), output or new_scratch_path(spark, "table-documents")
    )


def _render_section(heading: str, items: list[str]) -> str | None:
    return "\n  - ".join([f"{heading}:", *items]) if items else None


def _row_text_expr(table: Table) -> str:
    def format_value(field: Field) -> str:
        if field.data_type == "boolean":
            return (
                f"CASE {field.name} WHEN true THEN 'True' WHEN false THEN 'False' END"
            )
        return f"CAST({field.name} AS string)"

    field_exprs = (
        f"'{field.name}=' || coalesce({format_value(field)}, 'None')"
        for field in table.fields
    )
    return f"concat_ws(', ', {', '.join(field_exprs)})"
