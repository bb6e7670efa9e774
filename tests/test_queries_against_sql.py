"""Check every query with an exact, deterministic result against its reference SQL."""

import pytest

from poolpulse.plans import (
    activity,
    activity_sql,
    audits,
    audits_sql,
    estimates,
    estimates_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    insights,
    insights_sql,
    labels,
    labels_sql,
    maintenance,
    maintenance_sql,
    models,
    models_sql,
    network,
    network_sql,
)
from tests.helpers import assert_matches_sql, write_tables

REFERENCE_SQL = {
    activity.build_activity: activity_sql.ACTIVITY,
    activity.user_payments: activity_sql.USER_PAYMENTS,
    activity.user_timeline: activity_sql.USER_TIMELINE,
    activity.pool_membership: activity_sql.POOL_MEMBERSHIP,
    activity.observation_horizon: activity_sql.OBSERVATION_HORIZON,
    activity.distinct_invitations: activity_sql.DISTINCT_INVITATIONS,
    features.build_features: features_sql.FEATURED_ROWS,
    features.invitation_gap: features_sql.INVITATION_GAP,
    features.payment_gap: features_sql.PAYMENT_GAP,
    features.pool_reach: features_sql.POOL_REACH,
    features.common_pool_members: features_sql.COMMON_POOL_MEMBERS,
    features.lifetime_spend: features_sql.LIFETIME_SPEND,
    features.early_spend: features_sql.EARLY_SPEND,
    features.active_span: features_sql.ACTIVE_SPAN,
    labels.build_labels: labels_sql.LABELLED_USERS,
    labels.cohort_labels: labels_sql.COHORT_LABELS,
    labels.gap_violations: labels_sql.GAP_VIOLATIONS,
    labels.engagement_label: labels_sql.ENGAGEMENT_LABEL,
    labels.engagement_history: labels_sql.LABEL_PERIODS,
    labels.dedup_last_sign_in: labels_sql.SIGN_IN_GROUPS,
    models.build_model_matrix: models_sql.MODEL_MATRIX,
    models.class_balance: models_sql.CLASS_BALANCE,
    models.one_hot_category: models_sql.CATEGORY_INDICATORS,
    models.standardize_features: models_sql.Z_SCORES,
    models.feature_drift: models_sql.FEATURE_DRIFT,
    models.feature_correlation: models_sql.FEATURE_CORRELATION,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.weighted_prf: evaluation_sql.WEIGHTED_PRF,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.score_gains: evaluation_sql.SCORE_GAINS,
    insights.engagement_by_reach: insights_sql.ENGAGEMENT_BY_REACH,
    insights.engagement_by_gap: insights_sql.ENGAGEMENT_BY_GAP,
    insights.engagement_by_signup_and_category: insights_sql.ENGAGEMENT_BY_SIGNUP_AND_CATEGORY,
    insights.label_threshold_sensitivity: insights_sql.THRESHOLD_SENSITIVITY,
    insights.monthly_retention: insights_sql.MONTHLY_RETENTION,
    insights.second_invitation_survival: insights_sql.SECOND_INVITATION_SURVIVAL,
    insights.invitation_conversion: insights_sql.INVITATION_CONVERSION,
    insights.pool_summary: insights_sql.POOL_SUMMARY,
    network.early_pool_companions: network_sql.EARLY_POOL_COMPANIONS,
    network.early_pool_members: network_sql.EARLY_POOL_PAGES,
    network.point_in_time_reach: network_sql.POINT_IN_TIME_REACH,
    network.pool_overlap_pairs: network_sql.POOL_OVERLAP_PAIRS,
    estimates.approx_heavy_pools: estimates_sql.HEAVY_POOLS,
    audits.source_quality_report: audits_sql.SOURCE_QUALITY,
    audits.payment_attrition: audits_sql.PAYMENT_ATTRITION,
    audits.user_attrition: audits_sql.USER_ATTRITION,
    audits.repeat_invitation_inflation: audits_sql.SPEND_INFLATION,
    audits.double_click_payments: audits_sql.DOUBLE_CLICK_PAYMENTS,
    maintenance.payments_upsert: maintenance_sql.CURRENT_PAYMENTS,
    maintenance.label_refresh: maintenance_sql.LABEL_CHANGES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_dirty_tables(spark, messy_dir, query):
    assert_matches_sql(query(spark, messy_dir), messy_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "query", [activity.build_activity, labels.build_labels, evaluation.roc_curve]
)
def test_matches_sql_on_sample_tables(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), small_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "query",
    [
        activity.observation_horizon,
        labels.cohort_labels,
        models.class_balance,
        insights.label_threshold_sensitivity,
        audits.source_quality_report,
        audits.payment_attrition,
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, query):
    empty_dir = write_tables(tmp_path, {})
    assert_matches_sql(query(spark, empty_dir), empty_dir, REFERENCE_SQL[query])
