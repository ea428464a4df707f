"""Reference SQL (DuckDB dialect) for the change-feed jobs."""

from tabspark.functions.text import WHITESPACE
from tabspark.spec import ATTRIBUTE_NAMES, SUBSCRIBERS

_ATTRS = ", ".join(ATTRIBUTE_NAMES)

LATEST_SNAPSHOT_AS_OF_SQL = """
SELECT customerID, update_id, changed_at, Contract, MonthlyCharges, TotalCharges, Churn
FROM (SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, update_id DESC) AS rn
      FROM account_updates WHERE delivered_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
WHERE rn = 1 AND change_type = 'upsert'
"""

LATE_ARRIVALS_BY_DAY_SQL = """
SELECT CAST(delivered_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch_us(delivered_at) - epoch_us(changed_at) > 86400000000) AS BIGINT) AS late_rows,
       CAST(max(floor((epoch_us(delivered_at) - epoch_us(changed_at)) / 1000000)) AS BIGINT) AS max_lag_seconds,
       min(changed_at) AS oldest_change
FROM account_updates GROUP BY 1
"""

UPSERT_ACCOUNT_UPDATES_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, update_id DESC) AS rn
                 FROM account_updates) WHERE rn = 1)
SELECT customerID, {_ATTRS}, CAST(NULL AS BIGINT) AS last_update_id FROM subscriber_records
WHERE customerID NOT IN (SELECT customerID FROM latest)
UNION ALL
SELECT customerID, {_ATTRS}, update_id AS last_update_id FROM latest WHERE change_type = 'upsert'
"""

SUBSCRIBER_HISTORY_SQL = f"""
WITH changes AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerID, changed_at ORDER BY update_id DESC) AS rn FROM account_updates)
  WHERE rn = 1),
ordered AS (SELECT *, lead(changed_at) OVER (PARTITION BY customerID ORDER BY changed_at) AS valid_to FROM changes)
SELECT customerID, update_id, changed_at AS valid_from, valid_to, {_ATTRS} FROM ordered WHERE change_type = 'upsert'
"""

_STRIPPED = {c: f"trim({c}, '{WHITESPACE}')" for c in ATTRIBUTE_NAMES}
_WRONG_BINARY = " OR ".join(f"coalesce({_STRIPPED[c]} NOT IN ('Yes', 'No', 'Male', 'Female'), true)" for c in SUBSCRIBERS.mapped_binary)
_WRONG_NUMBER = " OR ".join(f"coalesce({c} < 0 OR isnan(CAST({c} AS DOUBLE)), true)" for c in ("SeniorCitizen", "tenure", "MonthlyCharges"))

SCREEN_ACCOUNT_UPDATES_SQL = f"""
WITH once AS (SELECT DISTINCT ON (update_id) * FROM account_updates),
cells AS (UNPIVOT (SELECT update_id, {", ".join(f"trim(CAST({c} AS VARCHAR), '{WHITESPACE}') AS {c}" for c in ATTRIBUTE_NAMES)}
                   FROM once WHERE change_type = 'upsert') ON {_ATTRS} INTO NAME name VALUE value),
found AS (
  SELECT update_id, 'binary' AS reason FROM once WHERE change_type = 'upsert' AND ({_WRONG_BINARY})
  UNION ALL SELECT update_id, 'target' FROM once WHERE change_type = 'upsert' AND coalesce({_STRIPPED["Churn"]} NOT IN ('Yes', 'No'), true)
  UNION ALL SELECT update_id, 'number' FROM once WHERE change_type = 'upsert' AND ({_WRONG_NUMBER})
  UNION ALL SELECT update_id, 'total' FROM once WHERE change_type = 'upsert' AND tenure > 0
    AND NOT regexp_full_match({_STRIPPED["TotalCharges"]}, '[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:inf(inity)?))')
  UNION ALL SELECT i.update_id, 'rule:' || r.rule_id FROM consistency_rules r
    JOIN cells i ON r.active AND i.name = r.if_column AND i.value = r.if_value
    LEFT JOIN cells t ON t.update_id = i.update_id AND t.name = r.then_column
    WHERE t.value IS DISTINCT FROM r.then_value),
listed AS (SELECT update_id, list_sort(list(DISTINCT reason)) AS reasons FROM found GROUP BY 1)
SELECT update_id, customerID, reasons IS NULL AS accepted, coalesce(reasons, []) AS reasons FROM once LEFT JOIN listed USING (update_id)
"""

_FEATURES = ", ".join(f"s.{c}" for c in ATTRIBUTE_NAMES if c != "Churn")

CHURN_TRAINING_SNAPSHOTS_SQL = f"""
WITH times AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-01 00:00:00+00', TIMESTAMPTZ '2026-12-01 00:00:00+00', INTERVAL 1 MONTH)) AS t),
feed AS (SELECT DISTINCT ON (update_id) * FROM account_updates WHERE customerID <> 'CU-UNASSIGNED'),
states AS (SELECT DISTINCT ON (t, customerID) t, feed.* FROM times JOIN feed ON changed_at <= t AND delivered_at <= t
           ORDER BY t, customerID, changed_at DESC, update_id DESC)
SELECT s.t AS snapshot_at, s.customerID, s.update_id, {_FEATURES},
  CAST(EXISTS (SELECT 1 FROM feed f WHERE f.customerID = s.customerID AND (f.changed_at, f.update_id) > (s.changed_at, s.update_id)
               AND f.changed_at <= s.t + INTERVAL 30 DAY AND (f.change_type = 'delete' OR trim(f.Churn, '{WHITESPACE}') = 'Yes')) AS INTEGER) AS churned
FROM states s WHERE s.change_type = 'upsert' AND trim(s.Churn, '{WHITESPACE}') = 'No'
"""
