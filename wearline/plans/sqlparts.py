"""Shared pieces of the DuckDB reference SQL that tests compare the Spark jobs with.

Each reference query reads the tables registered as views under their own names.
"""

SCORE_DOUBLES = ["rul_true", "rul_pred", "rul_pred_cox", "survival_prob_30", "survival_prob_72",
                 "time_to_failure_cycles", "failure_prob_30", "failure_prob_72", "failure_prob",
                 "anomaly_score"]

SCORES_CLEAN = (
    "SELECT DISTINCT dataset_id, batch_id, unit_id, asset_id, cycle, scored_at, rul_model, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in SCORE_DOUBLES)
    + ", failure_30_true, failure_72_true, is_anomaly, escalation_tier, sensor_readings_json FROM unit_scores"
)

SCORES_LATEST = (
    f"SELECT * FROM ({SCORES_CLEAN}) QUALIFY row_number() OVER "
    "(PARTITION BY dataset_id, batch_id, unit_id ORDER BY scored_at DESC) = 1"
)

SCORES_LATEST_BATCH = (
    f"SELECT * FROM ({SCORES_LATEST}) s WHERE batch_id = "
    "(SELECT max(batch_id) FROM unit_scores u WHERE u.dataset_id = s.dataset_id)"
)

# r, p, a, health and level over a scored row, as SQL expressions.
P = "coalesce(failure_prob_30, failure_prob)"
A = "coalesce(anomaly_score, 0)"
HEALTH = (f"CASE WHEN rul_pred IS NULL OR {P} IS NULL THEN NULL ELSE CAST(printf('%.1f', "
          f"0.6 * (least(rul_pred / 125.0, 1.0) * 100) + 0.4 * ((1 - {P}) * 100)) AS DOUBLE) END")
LEVEL = (f"CASE WHEN coalesce(rul_pred <= 10, false) OR coalesce({P} >= 0.85, false) "
         f"OR (coalesce({A} >= 75, false) AND coalesce(rul_pred <= 30, false)) THEN 'critical' "
         f"WHEN coalesce(rul_pred <= 30, false) OR coalesce({P} >= 0.60, false) OR coalesce({A} >= 55, false) "
         "THEN 'warning' ELSE 'normal' END")
ASSET = "coalesce(asset_id, 'ENG-' || printf('%03d', unit_id))"

CURRENT_ROWS = (
    "SELECT * FROM (SELECT DISTINCT dataset_id, split, unit_id, cycle, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
                for c in ["op_setting_1", "op_setting_2", "op_setting_3"] + [f"sensor_{i}" for i in range(1, 22)])
    + ", received_at FROM engine_cycles) QUALIFY row_number() OVER "
    "(PARTITION BY dataset_id, split, unit_id, cycle ORDER BY received_at DESC, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in ["op_setting_1", "op_setting_2", "op_setting_3"]
                + [f"sensor_{i}" for i in range(1, 22)])
    + ") = 1"
)
