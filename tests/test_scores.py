import pytest

from wearline.plans import scores as S

from .compare import assert_same, duck

CASES = [
    (S.health_score, S.HEALTH_SCORE_SQL, ["dataset_id", "batch_id", "unit_id"]),
    (S.alert_level, S.ALERT_LEVEL_SQL, ["dataset_id", "batch_id", "unit_id"]),
    (S.alert_message, S.ALERT_MESSAGE_SQL, ["dataset_id", "batch_id", "unit_id"]),
    (S.recommended_action, S.RECOMMENDED_ACTION_SQL, ["dataset_id", "batch_id", "unit_id"]),
    (S.escalation_routing, S.ESCALATION_ROUTING_SQL, ["dataset_id", "batch_id", "unit_id"]),
    (S.generate_alerts, S.GENERATE_ALERTS_SQL, ["dataset_id", "batch_id", "unit_id"]),
    (S.fleet_kpis, S.FLEET_KPIS_SQL, ["dataset_id"]),
    (S.health_distribution, S.HEALTH_DISTRIBUTION_SQL, ["dataset_id"]),
    (S.fleet_overview, S.FLEET_OVERVIEW_SQL, ["dataset_id", "unit_id"]),
    (S.active_alerts, S.ACTIVE_ALERTS_SQL, ["dataset_id", "unit_id"]),
    (S.asset_briefings, S.ASSET_BRIEFINGS_SQL, ["dataset_id", "unit_id"]),
    (S.shift_handover, S.SHIFT_HANDOVER_SQL, ["dataset_id"]),
    (S.read_unit_scores, S.READ_UNIT_SCORES_SQL, None),
    (S.regression_metrics, S.REGRESSION_METRICS_SQL, ["dataset_id", "batch_id"]),
    (S.asymmetric_rul_score, S.ASYMMETRIC_RUL_SCORE_SQL, ["dataset_id", "batch_id"]),
    (S.classification_metrics, S.CLASSIFICATION_METRICS_SQL, ["dataset_id", "batch_id"]),
    (S.roc_auc, S.ROC_AUC_SQL, ["dataset_id", "batch_id", "horizon"]),
    (S.concordance_index, S.CONCORDANCE_INDEX_SQL, ["dataset_id", "batch_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, key, folder):
    import os
    from .conftest import data_root
    d = os.path.join(data_root(), folder)
    assert_same(fn(spark, d), duck(d, sql), key)
