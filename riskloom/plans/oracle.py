"""Reference SQL (DuckDB dialect) stating what some jobs return; the tests compare the jobs with it.

Tables are registered as views under their names; times are UTC.
"""

# Per event: label of the latest report (ties: fraud wins), report times and distinct report count.
FINAL_LABELS_SQL = """
WITH r AS (SELECT DISTINCT * FROM fraud_labels)
SELECT event_id,
       arg_max(label, (reported_at, label)) AS label,
       max(reported_at) AS reported_at,
       min(reported_at) AS first_reported_at,
       count(*) AS n_reports
FROM r GROUP BY event_id
"""

# Online card snapshot at 2025-05-01: newest row in the 30-day time-to-live, then latest created.
LATEST_CARD_FEATURES_SQL = """
SELECT card_id, risk_score, avg_spend_30d, typical_countries, event_timestamp, created
FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY event_timestamp DESC, created DESC) AS rn
      FROM card_stats
      WHERE event_timestamp <= TIMESTAMPTZ '2025-05-01 00:00:00+00'
        AND event_timestamp > TIMESTAMPTZ '2025-05-01 00:00:00+00' - INTERVAL 30 DAY)
WHERE rn = 1
"""

# Online merchant snapshot at 2025-05-01, same rule.
LATEST_MERCHANT_FEATURES_SQL = """
SELECT merchant_id, fraud_rate_30d, avg_amount, transaction_count_30d, event_timestamp, created
FROM (SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY event_timestamp DESC, created DESC) AS rn
      FROM merchant_stats
      WHERE event_timestamp <= TIMESTAMPTZ '2025-05-01 00:00:00+00'
        AND event_timestamp > TIMESTAMPTZ '2025-05-01 00:00:00+00' - INTERVAL 30 DAY)
WHERE rn = 1
"""

# Requests per UTC minute, outcome and path.
TRAFFIC_COUNTERS_SQL = """
SELECT date_trunc('minute', received_at) AS window_start,
       CASE WHEN status_code = 200 THEN 'ok' WHEN status_code = 500 THEN 'error' ELSE 'rejected' END AS outcome,
       path, count(*) AS requests
FROM score_requests GROUP BY ALL
"""

# Cumulative score-time histogram per (config, path) over the service's fixed bounds.
LATENCY_HISTOGRAM_SQL = """
WITH t AS (SELECT config, path, feature_ms + infer_ms AS st FROM score_requests
           WHERE status_code = 200 AND feature_ms + infer_ms IS NOT NULL),
b AS (SELECT unnest([1, 2, 5, 10, 15, 20, 25, 30, 35, 40, 45, 50, 60, 75, 100, 150, 200, 500, 1000,
                     'Infinity'::DOUBLE]) AS le)
SELECT config, path, le::DOUBLE AS le, count(*) FILTER (WHERE st <= le) AS count
FROM t, b GROUP BY config, path, le
"""

# Reproducible traffic sample: md5 bucket of 'shadow' || event_id below 0.25.
SAMPLE_TRAFFIC_SQL = """
SELECT event_id, bucket FROM (
  SELECT DISTINCT event_id,
         ('0x' || substr(md5('shadow' || event_id), 1, 8))::UBIGINT / 4294967296.0 AS bucket
  FROM scored_events)
WHERE bucket < 0.25
"""

# Blend of base and online scores with weight 0.3, falling back to the base score.
ENSEMBLE_SCORE_SQL = """
SELECT event_id, scored_at, fraud_score, online_model_score,
       CASE WHEN online_model_score IS NULL OR isnan(online_model_score) THEN fraud_score
            ELSE 0.7 * fraud_score + 0.3 * online_model_score END AS ensemble
FROM scored_events
"""

# Scored rows of the hour before 2025-05-01, unchanged.
RECENT_SCORED_WINDOW_SQL = """
SELECT * FROM scored_events
WHERE timestamp >= TIMESTAMPTZ '2025-05-01 00:00:00+00' - INTERVAL 1 HOUR
  AND timestamp < TIMESTAMPTZ '2025-05-01 00:00:00+00'
"""

# Area under the ROC curve per model version (ties half), over decisions labelled within 90 days.
ROC_AUC_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                                                       ORDER BY scored_at, inference_latency_ms) AS rn
                          FROM scored_events) WHERE rn = 1),
l AS (SELECT s.event_id, s.model_version, s.fraud_score,
             arg_max(f.label, (f.reported_at, f.label)) AS label
      FROM s JOIN fraud_labels f ON f.event_id = s.event_id AND f.reported_at <= s.timestamp + INTERVAL 90 DAY
      GROUP BY ALL),
p AS (SELECT model_version, fraud_score FROM l WHERE label = 1),
n AS (SELECT model_version, fraud_score FROM l WHERE label <> 1),
pairs AS (SELECT p.model_version,
                 sum(CASE WHEN p.fraud_score > n.fraud_score THEN 1.0
                          WHEN p.fraud_score = n.fraud_score THEN 0.5 ELSE 0 END) AS wins
          FROM p JOIN n USING (model_version) GROUP BY ALL),
c AS (SELECT model_version, count(*) FILTER (WHERE label = 1) AS n_pos,
             count(*) FILTER (WHERE label <> 1) AS n_neg FROM l GROUP BY ALL)
SELECT model_version, wins / (n_pos * n_neg) AS auc, n_pos, n_neg
FROM pairs JOIN c USING (model_version) WHERE n_pos > 0 AND n_neg > 0
"""

ORACLES: dict[str, str] = {
    "final_labels": FINAL_LABELS_SQL,
    "latest_card_features": LATEST_CARD_FEATURES_SQL,
    "latest_merchant_features": LATEST_MERCHANT_FEATURES_SQL,
    "traffic_counters": TRAFFIC_COUNTERS_SQL,
    "latency_histogram": LATENCY_HISTOGRAM_SQL,
    "sample_traffic": SAMPLE_TRAFFIC_SQL,
    "ensemble_score": ENSEMBLE_SCORE_SQL,
    "recent_scored_window": RECENT_SCORED_WINDOW_SQL,
    "roc_auc": ROC_AUC_SQL,
}
