"""Network features and graph analytics over users who share pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolpulse.functions.columns import aliased_columns
from poolpulse.graph.communities import community_engagement, detect_communities
from poolpulse.graph.components import connected_components
from poolpulse.graph.core import bipartite_core
from poolpulse.graph.distances import hops_to_nearest
from poolpulse.graph.influence import influence
from poolpulse.graph.overlap import overlapping_pools
from poolpulse.graph.suggestions import suggestions
from poolpulse.operators import activity, labels, network
from poolpulse.plans.member_lookup import MemberLookup
from poolpulse.plans.stages import PipelineStages
from poolpulse.scratch import ScratchTable, create_scratch_folder
from poolpulse.sources.tables import ACTIVITY_TABLES, read_tables


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return ScratchTable(
        activity.build_memberships(*read_tables(spark, data_dir, ACTIVITY_TABLES))
    ).rows


def early_pool_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the co-members of each user's first two pools and compute their engagement rate.

    One row per user with activity. Co-members are deduplicated across the two pools, and
    `engaged_share` covers labelled co-members only.
    """
    stages = PipelineStages.read(spark, data_dir)
    users_df = labels.with_label(stages.histories).select(
        "user_id",
        "first_pool",
        "second_pool",
        *aliased_columns(churn=f"IF({labels.IS_VALID}, churn, NULL)"),
    )
    return network.count_companions(users_df, stages.members)


def early_pool_members(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish a member lookup for each user's first two pools, storing each member list once.

    One row per early pool and page of 1,000 members. Overwrites `<output_dir>/early_pool_members`,
    which `MemberLookup.members_for` reads for single-user lookups.
    """
    stages = PipelineStages.read(spark, data_dir, ACTIVITY_TABLES)
    target_dir = output_dir or create_scratch_folder(spark, "lookup")
    lookup = MemberLookup(spark, f"{target_dir}/early_pool_members")
    lookup.publish(stages.histories, stages.members)
    return lookup.pages()


def invitee_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five uninvited users with the highest affinity to each pool's members.

    One row per known pool and rank. The similarity of two users is the sum of 1 / size over their
    shared pools, and `affinity` is the sum of that similarity over the pool's members.
    """
    pools_df, invitations_df = read_tables(spark, data_dir, ["pools", "invitations"])
    return suggestions(
        _members(spark, data_dir), pools_df.selectExpr("id AS pool_id"), invitations_df
    )


def point_in_time_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network features using only the data available at prediction time.

    One row per user with a timestamped payment. Co-members count only if they had paid into the
    pool as of the user's second payment, or the first if there is only one.
    """
    return PipelineStages.read(
        spark, data_dir, ACTIVITY_TABLES, single_read=True
    ).reach_then


def pool_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of pools with overlapping membership, which indicate recurring groups.

    One row per pair with three or more shared members, with their Jaccard index.
    """
    return overlapping_pools(_members(spark, data_dir))


def member_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the membership graph.

    One row per user with activity, with their component's lowest user id, user count and pool count.
    """
    return connected_components(_members(spark, data_dir))


def member_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank to identify the most central users in the network.

    One row per user with activity. Scores average 1 and are within 0.1% of the exact values.
    """
    return influence(_members(spark, data_dir))


def membership_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core (k = 3) of the bipartite user-pool graph.

    One row per membership in the core, with the user and pool degrees counted within the core.
    """
    return bipartite_core(_members(spark, data_dir))


def hops_to_engaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's nearest engaged user and the shortest-path distance, with no hop limit.

    One row per user with activity. Engaged users are 0 hops from themselves; both columns are null
    if no engaged user is reachable.
    """
    stages = PipelineStages.read(spark, data_dir)
    return hops_to_nearest(stages.members, stages.judged.where("churn = 1"))


def member_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who repeatedly share pools, and summarise their engagement.

    One row per user with activity. `community_id` is the community's lowest user id, and the other
    columns are community-level aggregates.
    """
    stages = PipelineStages.read(spark, data_dir)
    return community_engagement(detect_communities(stages.members), stages.judged)
