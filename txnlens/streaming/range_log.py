"""An append-only table for streaming writes, partitioned for lookups by ID or time range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import LongType, StructType, TimestampType

from txnlens import schemas
from txnlens.operators.joins import Ranges, overlaps_any
from txnlens.sources.commits import AppendTable

# Sentinel lower and upper bounds for unbounded ranges.
DAWN, DUSK = -(2**62), 2**62


class RangePartitionedTable:
    """A table with one partition per micro-batch, keyed by the min and max of each column in ``range_cols``.

    Range columns must be integers or timestamps, which are compared as epoch microseconds. If their
    values increase as the stream progresses, partition pruning limits a lookup to a few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        range_cols: Sequence[str],
    ):
        self.schema = schema
        self._bounds: dict[str, Column] = {}
        for col_name in range_cols:
            self._bounds |= {
                f"min_{col_name}": F.min(self._number(col_name)),
                f"max_{col_name}": F.max(self._number(col_name)),
            }
        storage_schema = schemas.extend(
            schema, **dict.fromkeys(self._bounds, LongType())
        )
        self._table = AppendTable(
            spark, path, storage_schema, partition_by=list(self._bounds)
        )
        self._added: dict[str, dict[str, int]] = {}

    def _number(self, col_name: str) -> Column:
        return (
            unix_micros(col_name)
            if self.schema[col_name].dataType == TimestampType()
            else col(col_name)
        )

    def add(self, df: DataFrame, token: str) -> None:
        """Append ``df``, unless ``token`` is already committed."""
        bounds = dict(
            zip(self._bounds, df.agg(*self._bounds.values()).first(), strict=True)
        )
        if None not in bounds.values():
            self._table.write(
                df.withColumns(
                    {col_name: lit(bound) for col_name, bound in bounds.items()}
                ),
                token,
            )
            self._added[token] = bounds

    def read(self, **ranges_by_col: Ranges) -> DataFrame:
        """Return the rows where each given column falls within one of its inclusive ranges."""
        df = self._table.read()
        for col_name, ranges in ranges_by_col.items():
            partition_filter = overlaps_any(
                ranges, col(f"min_{col_name}"), col(f"max_{col_name}")
            )
            df = df.filter(
                partition_filter
                & overlaps_any(ranges, self._number(col_name), self._number(col_name))
            )
        return df.select(self.schema.names)

    def highest(self, col_name: str) -> int | None:
        """Return the maximum of ``col_name`` over the rows added in this run, or ``None`` if there are none."""
        return max(
            (bounds[f"max_{col_name}"] for bounds in self._added.values()), default=None
        )

    def forget(self, col_name: str, cutoff: int) -> None:
        """Delete the partitions added in this run whose maximum ``col_name`` is below ``cutoff``."""
        for token in [
            token
            for token, bounds in self._added.items()
            if bounds[f"max_{col_name}"] < cutoff
        ]:
            self._table.retire(token)
            del self._added[token]
