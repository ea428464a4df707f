"""Reference SQL (DuckDB dialect) stating what the evaluation jobs return."""

from tabspark.functions.text import WHITESPACE

VALID = "(SELECT * FROM model_scores WHERE label IS NOT NULL AND logit IS NOT NULL)"

TRAIN_WEIGHTS = f"""
(SELECT run_name, count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) AS positives,
        CASE WHEN count(*) FILTER (WHERE label = 1) > 0
             THEN count(*) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 1) END AS pos_weight
 FROM {VALID} WHERE split = 'train' GROUP BY run_name)
"""

_SOFTPLUS = "(greatest({z}, 0) + ln(1 + exp(-abs({z}))))"

POSITIVE_CLASS_WEIGHT_SQL = f"""
SELECT run_name, CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS negatives,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0
            THEN count(*) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 1) END AS pos_weight
FROM model_scores WHERE split = 'train' AND label IS NOT NULL GROUP BY run_name
"""

PREDICT_LABEL_SQL = """
SELECT score_id, run_name, split, label,
       CASE WHEN logit >= 0 THEN 1 / (1 + exp(-logit)) ELSE exp(logit) / (1 + exp(logit)) END AS probability,
       CASE WHEN logit IS NULL THEN NULL WHEN logit >= 0 THEN 1 ELSE 0 END AS prediction
FROM model_scores
"""

_LOSS_TERM = (
    "w.pos_weight * s.label * " + _SOFTPLUS.format(z="-s.logit") + " + (1 - s.label) * " + _SOFTPLUS.format(z="s.logit")
)

WEIGHTED_LOG_LOSS_SQL = f"""
SELECT s.run_name, s.split, CAST(count(*) AS BIGINT) AS rows, avg({_LOSS_TERM}) AS loss
FROM {VALID} s LEFT JOIN {TRAIN_WEIGHTS} w USING (run_name)
GROUP BY s.run_name, s.split
"""

ROC_AUC_SQL = f"""
WITH t AS (SELECT run_name, split, logit, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM {VALID} GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_name, split ORDER BY logit
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM t)
SELECT run_name, split, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY run_name, split
"""

_COUNTS = f"""
(SELECT run_name, split,
        count(*) FILTER (WHERE logit >= 0 AND label = 1) AS tp, count(*) FILTER (WHERE logit >= 0 AND label = 0) AS fp,
        count(*) FILTER (WHERE logit < 0 AND label = 1) AS fn, count(*) FILTER (WHERE logit < 0 AND label = 0) AS tn
 FROM {VALID} GROUP BY run_name, split)
"""

F1_SCORE_SQL = f"""
SELECT run_name, split, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM {_COUNTS}
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT * FROM {_COUNTS}),
s AS (SELECT run_name, split,
        CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
        tn + fp AS s0,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
        tp + fn AS s1, tp + tn + fp + fn AS n,
        CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) ELSE 0.0 END AS acc FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
                CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1 FROM s)
SELECT run_name, split, 'No Churn' AS item, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT run_name, split, 'Churn', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT run_name, split, 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT run_name, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT run_name, split, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
       (f0 * s0 + f1 * s1) / n, CAST(n AS BIGINT) FROM f
"""

EVALUATE_MODEL_RUNS_SQL = f"""
SELECT l.run_name, l.split, l.rows, a.positives, w.pos_weight, l.loss, a.auc, f.f1
FROM ({WEIGHTED_LOG_LOSS_SQL}) l JOIN ({ROC_AUC_SQL}) a USING (run_name, split)
JOIN ({F1_SCORE_SQL}) f USING (run_name, split) LEFT JOIN {TRAIN_WEIGHTS} w USING (run_name)
"""

EVALUATE_SPLIT_SQL = f"""
SELECT max(loss) AS loss, max(auc) AS auc, coalesce(max(f1), 0.0) AS f1
FROM ({EVALUATE_MODEL_RUNS_SQL}) WHERE run_name = 'mlp_h128_d30' AND split = 'test'
"""

SCORE_CALIBRATION_SQL = f"""
SELECT run_name, split, bin, CAST(count(*) AS BIGINT) AS rows, avg(p) AS mean_probability,
       avg(CAST(label AS DOUBLE)) AS observed_rate
FROM (SELECT *, CAST(least(floor(p * 10), 9) AS INTEGER) AS bin
      FROM (SELECT *, CASE WHEN logit >= 0 THEN 1 / (1 + exp(-logit)) ELSE exp(logit) / (1 + exp(logit)) END AS p
            FROM {VALID}))
GROUP BY run_name, split, bin
"""

PR_AUC_SQL = """
WITH scores AS (SELECT run_name, split, logit, count(*) FILTER (WHERE label = 1) AS pos, count(*) AS n
                FROM model_scores WHERE label IS NOT NULL AND logit IS NOT NULL GROUP BY ALL),
above AS (SELECT *, sum(pos) OVER w / sum(n) OVER w AS precision FROM scores
          WINDOW w AS (PARTITION BY run_name, split ORDER BY logit DESC))
SELECT run_name, split, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 THEN sum(pos * precision) / sum(pos) END AS pr_auc
FROM above GROUP BY ALL
"""

TUNE_DECISION_THRESHOLD_SQL = """
WITH valid AS (SELECT * FROM model_scores WHERE label IS NOT NULL AND logit IS NOT NULL),
val AS (SELECT run_name, logit, count(*) FILTER (WHERE label = 1) AS pos, count(*) AS n FROM valid WHERE split = 'val' GROUP BY ALL),
tried AS (SELECT run_name, logit, 2 * sum(pos) OVER (PARTITION BY run_name ORDER BY logit DESC)
                 / (sum(n) OVER (PARTITION BY run_name ORDER BY logit DESC) + sum(pos) OVER (PARTITION BY run_name)) AS f1 FROM val),
best AS (SELECT DISTINCT ON (run_name) run_name, logit AS threshold, f1 AS val_f1 FROM tried ORDER BY run_name, f1 DESC, logit DESC),
tested AS (
  SELECT run_name,
    coalesce(2.0 * count(*) FILTER (WHERE label = 1 AND logit >= threshold)
             / nullif(count(*) FILTER (WHERE label = 1) + count(*) FILTER (WHERE logit >= threshold), 0), 0.0) AS test_f1,
    coalesce(2.0 * count(*) FILTER (WHERE label = 1 AND logit >= 0)
             / nullif(count(*) FILTER (WHERE label = 1) + count(*) FILTER (WHERE logit >= 0), 0), 0.0) AS test_f1_default
  FROM valid JOIN best USING (run_name) WHERE split = 'test' GROUP BY run_name)
SELECT run_name, threshold, val_f1, test_f1, test_f1_default FROM best LEFT JOIN tested USING (run_name)
"""

_PAIRS = "sum(pos * (below + neg / 2.0)) / nullif(sum(pos) * sum(neg), 0)"

LEAKAGE_FREE_AUC_SQL = f"""
WITH test AS (
  SELECT *, EXISTS (SELECT 1 FROM model_scores t WHERE t.split = 'train' AND t.run_name = s.run_name AND t.customerID = s.customerID) AS leaked
  FROM model_scores s WHERE split = 'test' AND label IS NOT NULL AND logit IS NOT NULL),
both_sets AS (SELECT run_name, logit, label, false AS unseen FROM test UNION ALL SELECT run_name, logit, label, true FROM test WHERE NOT leaked),
scores AS (SELECT run_name, unseen, logit, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM both_sets GROUP BY ALL),
ranked AS (SELECT *, sum(neg) OVER (PARTITION BY run_name, unseen ORDER BY logit) - neg AS below FROM scores),
auc AS (SELECT run_name, unseen, {_PAIRS} AS auc FROM ranked GROUP BY ALL)
SELECT run_name, count(*) AS test_rows, count(*) FILTER (WHERE leaked) AS leaked_rows,
       (SELECT auc FROM auc WHERE auc.run_name = test.run_name AND NOT unseen) AS auc,
       (SELECT auc FROM auc WHERE auc.run_name = test.run_name AND unseen) AS auc_unseen
FROM test GROUP BY run_name
"""

REVENUE_AT_RISK_SQL = f"""
WITH scores AS (SELECT run_name, logit, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
                FROM model_scores WHERE split = 'val' AND label IS NOT NULL AND logit IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, sum(neg) OVER (PARTITION BY run_name ORDER BY logit) - neg AS below FROM scores),
best AS (SELECT run_name FROM (SELECT run_name, {_PAIRS} AS auc FROM ranked GROUP BY ALL) WHERE auc IS NOT NULL ORDER BY auc DESC, run_name LIMIT 1),
latest AS (SELECT DISTINCT ON (customerID) customerID, logit FROM model_scores WHERE run_name = (FROM best) AND logit IS NOT NULL
           ORDER BY customerID, scored_at DESC, score_id DESC),
present AS (SELECT DISTINCT * FROM subscriber_records WHERE trim(Churn, '{WHITESPACE}') = 'No'),
priced AS (SELECT trim(Contract, '{WHITESPACE}') AS Contract, logit, CASE WHEN isnan(MonthlyCharges) THEN 0 ELSE coalesce(MonthlyCharges, 0) END AS charges
           FROM present LEFT JOIN latest ON present.customerID = latest.customerID AND present.customerID <> 'CU-UNASSIGNED')
SELECT Contract, (FROM best) AS run_name, count(*) AS subscribers, count(logit) AS scored, count(*) FILTER (WHERE logit >= 0) AS likely_churners,
       coalesce(sum(charges) FILTER (WHERE logit IS NOT NULL), 0) AS revenue,
       coalesce(sum(charges / (1 + exp(-logit))) FILTER (WHERE logit IS NOT NULL), 0) AS revenue_at_risk
FROM priced WHERE (FROM best) IS NOT NULL GROUP BY Contract
"""

EXPORT_RUN_METRICS_SQL = f"""
WITH valid AS (SELECT * FROM model_scores WHERE label IS NOT NULL AND logit IS NOT NULL),
scores AS (SELECT run_name, split, logit, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM valid GROUP BY ALL),
ranked AS (SELECT *, sum(neg) OVER (PARTITION BY run_name, split ORDER BY logit) - neg AS below FROM scores),
auc AS (SELECT run_name, split, {_PAIRS} AS auc FROM ranked GROUP BY ALL),
tested AS (SELECT run_name, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positive, count(*) FILTER (WHERE logit >= 0) AS predicted,
                  count(*) FILTER (WHERE label = 1 AND logit >= 0) AS hits FROM valid WHERE split = 'test' GROUP BY run_name)
SELECT run_name, (SELECT 'metrics_' || strftime(max(scored_at), '%Y%m%d') || '.json' FROM model_scores m WHERE m.run_name = tested.run_name) AS metrics_file,
       (SELECT auc FROM auc WHERE auc.run_name = tested.run_name AND split = 'val') AS val_auc,
       (SELECT auc FROM auc WHERE auc.run_name = tested.run_name AND split = 'test') AS test_auc,
       coalesce(2.0 * hits / nullif(positive + predicted, 0), 0) AS test_f1, coalesce(hits / nullif(predicted, 0), 0) AS test_precision,
       coalesce(hits / nullif(positive, 0), 0) AS test_recall, (n - positive - predicted + 2 * hits) / n AS test_accuracy
FROM tested
"""
