"""Pre-partitioned adjacency lists for iterative message passing between users and pools."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators.skew import find_hot_keys, skew_join
from poolpulse.scratch import ScratchTable, materialize
from poolpulse.session import overridden

# A key with more memberships than this is a hot key and is never collected in a single task.
LIST_ROWS = 50_000
_PARTITION_ROWS = 500_000
_MIN_PARTITION_ROWS = 25_000


class Adjacency:
    """Adjacency lists from each `key` to its `neighbour_col` values, partitioned by key.

    Only the values are shuffled; the lists keep their partitioning. Memberships of hot keys are
    stored as individual rows and processed with skew-aware joins and aggregations.
    """

    def __init__(self, members: DataFrame, key: str, neighbour_col: str):
        spark = members.sparkSession
        members = members.select(key, neighbour_col)
        n_rows = members.count()
        parallelism = spark.sparkContext.defaultParallelism
        self._key, self._other = key, neighbour_col
        self._n_parts = max(
            min(parallelism, n_rows // _MIN_PARTITION_ROWS + 1),
            -(-n_rows // _PARTITION_ROWS),
        )
        self._busy = find_hot_keys(members, key, LIST_ROWS)
        if self._busy:
            members, hot_members = self._split(members)
            self._of_busy = ScratchTable(hot_members.repartition(self._n_parts)).rows
        adjacency_lists = (
            self._placed(members)
            .groupBy(key)
            .agg(*aliased_columns(_ends=f"collect_list({neighbour_col})"))
        )
        # Disable AQE, because checkpointing an adaptive plan loses its output partitioning.
        with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
            self._lists = materialize(adjacency_lists)

    def send(self, values: DataFrame) -> DataFrame:
        """Join each membership to `values`, which must have one row per key."""
        joined = self._lists.join(self._placed(values).hint("shuffle_hash"), self._key)
        messages = joined.selectExpr(
            *values.columns, f"explode(_ends) AS {self._other}"
        )
        return (
            messages.unionByName(skew_join(self._of_busy, values, self._key))
            if self._busy
            else messages
        )

    def gather(
        self, messages: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run per-key aggregations in one shared shuffle, on about one message per membership."""
        if not self._busy:
            return aggregate(self._placed(messages))
        regular_messages, hot_messages = self._split(messages)
        return aggregate(self._placed(regular_messages)).unionByName(
            aggregate(hot_messages)
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._n_parts, self._key)

    def _split(self, df: DataFrame) -> list[DataFrame]:
        return [
            skew_join(df, self._busy.rows, self._key, how) for how in ("anti", "semi")
        ]


def build_adjacency_lists(members: DataFrame) -> tuple[Adjacency, Adjacency]:
    """Build adjacency lists keyed by user and by pool. Neither id may be null."""
    return Adjacency(members, "user_id", "pool_id"), Adjacency(
        members, "pool_id", "user_id"
    )
