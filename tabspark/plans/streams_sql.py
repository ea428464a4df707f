"""Reference SQL (DuckDB dialect): the final results the streaming jobs must reach."""

from tabspark.plans.audit_sql import number_sql, strip_sql
from tabspark.spec import ATTRIBUTE_NAMES

_ATTRS = ", ".join(ATTRIBUTE_NAMES)

STREAM_ACCOUNT_UPDATES_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY changed_at DESC, update_id DESC) AS rn,
         count(DISTINCT update_id) OVER (PARTITION BY customerID) AS changes
  FROM account_updates)
SELECT customerID, update_id, change_type, changed_at, change_type = 'delete' AS deleted,
       CAST(changes AS BIGINT) AS changes, {_ATTRS}
FROM ranked WHERE rn = 1
"""

STREAM_DELIVERY_QUALITY_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(DISTINCT update_id) AS BIGINT) AS copies,
       CAST(count(*) FILTER (WHERE epoch_us(delivered_at) - epoch_us(changed_at) > 86400000000) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE change_type = 'delete') AS BIGINT) AS deletes,
       CAST(count(*) FILTER (WHERE change_type = 'upsert' AND {strip_sql('TotalCharges')} = '') AS BIGINT) AS blank_totals,
       CAST(count(*) FILTER (WHERE change_type = 'upsert' AND {number_sql('TotalCharges')} IS NULL) AS BIGINT) AS missing_totals,
       min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
FROM account_updates GROUP BY source_file
"""
