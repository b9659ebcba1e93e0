"""Window operations over long sequences, such as a conversation or a log file.

A window partitioned by the sequence key would put an entire sequence in one task. Instead, each sequence is split into
blocks that are processed independently, and only a few rows per block are combined across blocks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyrail.functions.expressions import named_columns
from tallyrail.operators.frames import fits_broadcast


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by the ``key`` columns and totally ordered by the ``order`` columns.

    ``block`` is a SQL expression that is non-decreasing in that order, such as a timestamp truncated to the hour.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    block: str

    def neighbors(self, df: DataFrame, value: str, **offsets: int) -> DataFrame:
        """Add a column per keyword argument with the lead of ``value`` at that offset (lag, if negative).

        ``value`` must not be null; a null result means that there is no row at that offset.
        """
        max_offset = max(map(abs, offsets.values()))
        block_window = self._over((*self.key, "_block"), self.order)
        sequence_window = self._over(self.key, self.order)

        def build_offset_expr(offset: int) -> str:
            return f"{'lag' if offset < 0 else 'lead'}(_value, {abs(offset)})"

        if fits_broadcast(df):
            # The entire input fits in one task, so a single window is enough.
            offset_exprs = (
                f"{build_offset_expr(offset)} {sequence_window} AS {name}"
                for name, offset in offsets.items()
            )
            return df.selectExpr("*", f"{value} AS _value").selectExpr(
                *df.columns, *offset_exprs
            )
        windowed_df = df.selectExpr(
            "*", f"{self.block} AS _block", f"{value} AS _value"
        ).selectExpr(
            "*",
            *(
                f"{build_offset_expr(offset)} {block_window} AS {name}"
                for name, offset in offsets.items()
            ),
            f"lag(1, {max_offset}) {block_window} IS NULL OR lead(1, {max_offset}) {block_window} IS NULL AS _at_seam",
        )
        boundary_df = windowed_df.filter("_at_seam").selectExpr(
            *df.columns,
            *(
                f"coalesce({name}, {build_offset_expr(offset)} {sequence_window}) AS {name}"
                for name, offset in offsets.items()
            ),
        )
        return (
            windowed_df.filter("NOT _at_seam")
            .selectExpr(*df.columns, *offsets)
            .union(boundary_df)
        )

    def running(self, df: DataFrame, agg_func: str, **values: str) -> DataFrame:
        """Add a column per keyword argument with the cumulative ``agg_func`` (sum, max, min, bit_or) of its expression.

        The aggregate of all preceding blocks is prepended to each block as an extra row, which avoids a join.
        """
        values_df = df.selectExpr(
            "*",
            f"{self.block} AS _block",
            *(f"{sql} AS {name}" for name, sql in values.items()),
        )
        preceding_window = self._over(
            self.key, ("_block",), "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        prefix_aggregates = (
            values_df.groupBy(*self.key, "_block")
            .agg(*named_columns(**{name: f"{agg_func}({name})" for name in values}))
            .selectExpr(
                *self.key,
                "_block",
                *(
                    f"{agg_func}({name}) {preceding_window} AS {name}"
                    for name in values
                ),
            )
            .dropna(how="all", subset=list(values))
        )
        running_window = self._over(
            (*self.key, "_block"),
            ("_is_row NULLS FIRST", *self.order),
            "ROWS UNBOUNDED PRECEDING",
        )
        return (
            values_df.selectExpr("*", "true AS _is_row")
            .unionByName(prefix_aggregates, allowMissingColumns=True)
            .selectExpr(
                *df.columns,
                "_is_row",
                *(f"{agg_func}({name}) {running_window} AS {name}" for name in values),
            )
            .filter("_is_row")
            .drop("_is_row")
        )

    @staticmethod
    def _over(
        partition_by: tuple[str, ...], order_by: tuple[str, ...], frame: str = ""
    ) -> str:
        return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} {frame})"
