"""A persisted lookup of the members of each user's first two pools, using linear storage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from poolpulse.operators.network import MEMBERS_PER_PAGE, paginate_members
from poolpulse.operators.skew import skew_join
from poolpulse.scratch import ScratchTable
from poolpulse.session import run_concurrently
from poolpulse.sources import partitioned
from poolpulse.sources.files import get_folder_size

# Each table's schema and key columns.
_TABLES = {
    "pages": (
        """pool_id bigint, page_no int, pool_size bigint, member_ids array<bigint>,
           first_pool_of array<bigint>, second_pool_of array<bigint>""",
        ("pool_id", "page_no"),
    ),
    "users": ("user_id bigint, first_pool bigint, second_pool bigint", ("user_id",)),
}


@dataclass(frozen=True)
class MemberLookup:
    """Lookup tables of early pool members (partitioned by pool) and first two pools (by user).

    Members are stored once per pool, as listing them per user would be quadratic in pool size.
    """

    spark: SparkSession
    folder: str

    def publish(
        self, users: DataFrame, members: DataFrame, page_size: int = MEMBERS_PER_PAGE
    ) -> None:
        """Build the lookup from `users` and their pools' `members`, overwriting the stored tables."""
        users = users.select("user_id", "first_pool", "second_pool")
        tables = {"pages": paginate_members(users, members, page_size), "users": users}
        staged_tables = dict(
            zip(tables, run_concurrently(self.spark, ScratchTable, tables.values()))
        )

        def write(name: str) -> None:
            (_, keys), table = _TABLES[name], staged_tables[name]
            table_dir = f"{self.folder}/{name}"
            size_bytes = get_folder_size(self.spark, table.folder)
            partitioned.write_in_ranges(
                table.rows, keys, table_dir, size_bytes, "overwrite"
            )
            table.discard()

        run_concurrently(self.spark, write, tables)

    def pages(self) -> DataFrame:
        """Return all stored member pages; see `paginate_members`."""
        return self._scan("pages")

    def members_for(self, user_ids: DataFrame) -> DataFrame:
        """Return the member pages of each requested user's first (`slot` 1) and second pool.

        Only the partitions containing those users and their pools are read.
        """
        user_ids = user_ids.select("user_id")
        user_pools = (
            skew_join(self._scan("users", user_ids), user_ids, "user_id", "semi")
            .selectExpr(
                "user_id", "stack(2, 1, first_pool, 2, second_pool) AS (slot, pool_id)"
            )
            .where("pool_id IS NOT NULL")
        )
        pages = skew_join(
            user_pools, self._scan("pages", user_pools.select("pool_id")), "pool_id"
        )
        return pages.drop("first_pool_of", "second_pool_of")

    def _scan(self, name: str, lookup_keys: DataFrame | None = None) -> DataFrame:
        schema = StructType.fromDDL(_TABLES[name][0])
        return partitioned.scan(
            self.spark, schema, [f"{self.folder}/{name}"], lookup_keys
        )
