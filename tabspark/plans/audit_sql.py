"""Reference SQL (DuckDB dialect) stating what the audit jobs return.

Each constant is named for the job it checks and reads the tables as views under their
own names. The tests run them in DuckDB and compare with the Spark jobs.
"""

from tabspark.functions.text import INFINITY_PATTERN, NUMBER_PATTERN, WHITESPACE
from tabspark.spec import ATTRIBUTE_NAMES

_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)
_NUM_RE = NUMBER_PATTERN
_INF_RE = INFINITY_PATTERN


def strip_sql(c: str) -> str:
    """Stripped text of a column."""
    return f"trim({c}, {_WS})"


def number_sql(c: str) -> str:
    """Stripped text parsed as a number, null unless it is one."""
    s = strip_sql(c)
    return (
        f"CASE WHEN regexp_full_match({s}, '{_NUM_RE}') OR regexp_full_match({s}, '{_INF_RE}') "
        f"THEN TRY_CAST({s} AS DOUBLE) END"
    )


def nonan_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_RAW = ["customerID", *ATTRIBUTE_NAMES]
_STRING = [c for c in _RAW if c not in ("SeniorCitizen", "tenure", "MonthlyCharges")]


def _norm(c: str) -> str:
    if c in _STRING:
        return f"{strip_sql(c)} AS {c}"
    if c == "MonthlyCharges":
        return f"{nonan_sql(c)} AS {c}"
    return c


NORMALIZED = f"(SELECT {', '.join(_norm(c) for c in _RAW)} FROM subscriber_records)"
AUDIT = f"(SELECT *, coalesce(TotalCharges = '', false) AS blank, {number_sql('TotalCharges')} AS num FROM {NORMALIZED})"

STRIP_STRINGS_SQL = "SELECT " + ", ".join(
    f"{strip_sql(c)} AS {c}" if c in _STRING else c for c in _RAW
) + " FROM subscriber_records"

FLAG_BLANK_SQL = f"SELECT customerID, TotalCharges, coalesce({strip_sql('TotalCharges')} = '', false) AS total_blank FROM subscriber_records"

TO_NUMERIC_SQL = f"SELECT customerID, TotalCharges, {number_sql('TotalCharges')} AS total_num FROM subscriber_records"

FILL_MISSING_SQL = f"SELECT customerID, tenure, coalesce({number_sql('TotalCharges')}, 0.0) AS total_filled FROM subscriber_records"

ENCODE_TARGET_SQL = (
    f"SELECT customerID, Churn, CAST(CASE {strip_sql('Churn')} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS label "
    "FROM subscriber_records"
)


def binary_sql(c: str) -> str:
    return f"CAST(CASE {strip_sql(c)} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 WHEN 'Male' THEN 1 WHEN 'Female' THEN 0 END AS INTEGER)"


ENCODE_BINARY_SQL = (
    "SELECT customerID, "
    + ", ".join(f"{binary_sql(c)} AS {c}" for c in ["gender", "Partner", "Dependents", "PhoneService", "PaperlessBilling"])
    + " FROM subscriber_records"
)


def _clean(c: str) -> str:
    if c in ("gender", "Partner", "Dependents", "PhoneService", "PaperlessBilling"):
        return f"{binary_sql(c)} AS {c}"
    if c == "TotalCharges":
        return f"coalesce({number_sql(c)}, 0.0) AS {c}"
    if c == "Churn":
        return f"CAST(CASE {strip_sql(c)} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS {c}"
    if c == "MonthlyCharges":
        return f"{nonan_sql(c)} AS {c}"
    if c in _STRING:
        return f"{strip_sql(c)} AS {c}"
    return c


CLEAN_TABLE_SQL = "SELECT " + ", ".join(_clean(c) for c in ATTRIBUTE_NAMES) + " FROM subscriber_records"

TABLE_SHAPE_SQL = "SELECT count(*) AS rows, CAST(21 AS INTEGER) AS columns FROM subscriber_records"

_ALL = ", ".join(_RAW)
_NO_ID = ", ".join(ATTRIBUTE_NAMES)

DUPLICATE_ROWS_SQL = f"SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM {NORMALIZED})) AS BIGINT) AS duplicate_rows FROM subscriber_records"

DUPLICATE_KEYS_SQL = f"SELECT CAST(count(*) - count(DISTINCT {strip_sql('customerID')}) AS BIGINT) AS duplicate_customer_id FROM subscriber_records"

DUPLICATES_IGNORING_KEY_SQL = f"SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_NO_ID} FROM {NORMALIZED})) AS BIGINT) AS duplicate_rows_excluding_customer_id FROM subscriber_records"

DUPLICATE_ID_REPORT_SQL = f"""
SELECT customerID, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT {_ALL}, count(*) AS n FROM {NORMALIZED} GROUP BY ALL)
GROUP BY customerID HAVING sum(n) > 1
"""

MISSING_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE blank) AS BIGINT) AS blank_total_charges,
       CAST(count(*) FILTER (WHERE num IS NULL) AS BIGINT) AS missing_total_charges_after_cast
FROM {AUDIT}
"""

CONDITIONAL_MISSING_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE tenure = 0 AND num IS NULL) AS BIGINT) AS tenure_zero_and_missing_total_charges,
       CAST(count(*) FILTER (WHERE tenure > 0 AND num IS NULL) AS BIGINT) AS tenure_positive_and_missing_total_charges
FROM {AUDIT}
"""

RULE_VIOLATIONS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE PhoneService = 'No' AND MultipleLines IS DISTINCT FROM 'No phone service') AS BIGINT)
       AS phone_logic_mismatches
FROM {NORMALIZED}
"""

_SERVICES = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"]

DEPENDENT_RULE_VIOLATIONS_SQL = (
    "WITH c AS (SELECT "
    + ", ".join(
        f"count(*) FILTER (WHERE InternetService = 'No' AND {c} IS DISTINCT FROM 'No internet service') AS {c}"
        for c in _SERVICES
    )
    + f" FROM {NORMALIZED}) "
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS BIGINT) AS violations FROM c" for c in _SERVICES)
    + " UNION ALL SELECT 'total', CAST(" + " + ".join(_SERVICES) + " AS BIGINT) FROM c"
)

MISSING_COUNTS_ALL_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c == "MonthlyCharges" else "")
    + ") AS BIGINT) AS nulls, CAST("
    + (f"count(*) FILTER (WHERE {strip_sql(c)} = '')" if c in _STRING else "0")
    + " AS BIGINT) AS blanks FROM subscriber_records"
    for c in _RAW
)


def _text(c: str) -> str:
    return f"trim(CAST({c} AS VARCHAR), {_WS})"


def _rule_rows_sql() -> str:
    """Each active rule evaluated against every subscriber row (columns named in the rules table)."""
    cases_if = " ".join(f"WHEN '{c}' THEN {_text(c)}" for c in _RAW)
    return f"""
SELECT s.customerID, r.rule_id, r.rule_name,
       CASE r.if_column {cases_if} END AS if_value_seen,
       CASE r.then_column {cases_if} END AS then_value_seen,
       trim(r.if_value, {_WS}) AS if_value, trim(r.then_value, {_WS}) AS then_value
FROM subscriber_records s, consistency_rules r WHERE r.active
"""


TABLE_RULE_VIOLATIONS_SQL = f"""
SELECT rule_id, rule_name,
       CAST(count(*) FILTER (WHERE if_value_seen = if_value AND then_value_seen IS DISTINCT FROM then_value) AS BIGINT) AS violations
FROM ({_rule_rows_sql()}) GROUP BY rule_id, rule_name
"""

RULE_VIOLATION_ROWS_SQL = f"""
SELECT customerID, rule_id, if_value_seen, then_value_seen
FROM ({_rule_rows_sql()})
WHERE if_value_seen = if_value AND then_value_seen IS DISTINCT FROM then_value
"""

_LONG_NUM = f"""
(SELECT customerID, 'tenure' AS column_name, CAST(tenure AS DOUBLE) AS value FROM {AUDIT}
 UNION ALL SELECT customerID, 'MonthlyCharges', MonthlyCharges FROM {AUDIT}
 UNION ALL SELECT customerID, 'TotalCharges_num', num FROM {AUDIT})
"""

_QUANTILES = f"""
(SELECT n.column_name, q.q1, q.q3, q.p01, q.p99,
        q.q1 - 1.5 * (q.q3 - q.q1) AS lower, q.q3 + 1.5 * (q.q3 - q.q1) AS upper
 FROM (SELECT * FROM (VALUES ('tenure'), ('MonthlyCharges'), ('TotalCharges_num')) AS t(column_name)) n
 LEFT JOIN (SELECT column_name,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.99) AS p99
   FROM {_LONG_NUM} WHERE value IS NOT NULL GROUP BY column_name) q USING (column_name))
"""

IQR_OUTLIERS_SQL = f"""
SELECT q.column_name, q.q1, q.q3, q.lower, q.upper,
       CAST((SELECT count(*) FROM {_LONG_NUM} l WHERE l.column_name = q.column_name
             AND (l.value < q.lower OR l.value > q.upper)) AS BIGINT) AS outliers
FROM {_QUANTILES} q
"""

TAIL_PERCENTILES_SQL = f"SELECT column_name, p01, p99 FROM {_QUANTILES}"

OUTLIER_ROWS_SQL = f"""
SELECT l.customerID, l.column_name, l.value, q.lower, q.upper
FROM {_LONG_NUM} l JOIN {_QUANTILES} q USING (column_name)
WHERE l.value < q.lower OR l.value > q.upper
"""

QUALITY_SUMMARY_SQL = f"""
WITH a AS (SELECT * FROM {AUDIT}),
counts AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE blank) AS blank_total_charges,
    count(*) FILTER (WHERE num IS NULL) AS missing_total_charges_after_cast,
    count(*) FILTER (WHERE tenure = 0 AND num IS NULL) AS tenure_zero_and_missing_total_charges,
    count(*) FILTER (WHERE tenure > 0 AND num IS NULL) AS tenure_positive_and_missing_total_charges,
    count(*) FILTER (WHERE PhoneService = 'No' AND MultipleLines IS DISTINCT FROM 'No phone service') AS phone_logic_mismatches,
    {", ".join(f"count(*) FILTER (WHERE InternetService = 'No' AND {c} IS DISTINCT FROM 'No internet service') AS {c}_logic_mismatches" for c in _SERVICES)}
  FROM a),
d AS (SELECT
    (SELECT count(*) FROM a) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM a)) AS duplicate_rows,
    (SELECT count(*) FROM a) - (SELECT count(DISTINCT customerID) FROM a) AS duplicate_customer_id,
    (SELECT count(*) FROM a) - (SELECT count(*) FROM (SELECT DISTINCT {_NO_ID} FROM a)) AS duplicate_rows_excluding_customer_id),
q AS ({IQR_OUTLIERS_SQL.strip()}),
t AS ({TAIL_PERCENTILES_SQL})
SELECT metric, CAST(value AS DOUBLE) AS value FROM (
  UNPIVOT (SELECT * FROM counts, d, (SELECT 21 AS columns)) ON COLUMNS(*) INTO NAME metric VALUE value)
UNION ALL SELECT column_name || '_iqr_lower', lower FROM q
UNION ALL SELECT column_name || '_iqr_upper', upper FROM q
UNION ALL SELECT column_name || '_iqr_outliers', CAST(outliers AS DOUBLE) FROM q
UNION ALL SELECT column_name || '_p01', p01 FROM t
UNION ALL SELECT column_name || '_p99', p99 FROM t
"""

_PROFILE_TEXT = f"(SELECT {', '.join(f'{strip_sql(c)} AS {c}' if c in _STRING else c for c in _RAW)} FROM subscriber_records)"
_CANDIDATES = [c for c in _STRING if c != "customerID"]

_LONG_TEXT = " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS category FROM {_PROFILE_TEXT}" for c in _CANDIDATES)

LOW_CARDINALITY_COLUMNS_SQL = f"""
SELECT feature AS column_name, CAST(count(*) AS BIGINT) AS distinct_values
FROM (SELECT DISTINCT feature, category FROM ({_LONG_TEXT}))
GROUP BY feature HAVING count(*) <= 20
"""

_SHARES = f"""
(SELECT feature, category, CAST(count(*) AS BIGINT) AS rows,
        count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
 FROM ({_LONG_TEXT}) WHERE feature IN (SELECT column_name FROM ({LOW_CARDINALITY_COLUMNS_SQL}))
 GROUP BY feature, category)
"""

CATEGORY_SHARES_SQL = f"SELECT feature, category, rows, share FROM {_SHARES}"

RARE_CATEGORIES_SQL = f"""
SELECT feature, category, round_even(share * 10000, 0) / 10000 AS share
FROM {_SHARES} WHERE share < 0.01 ORDER BY feature, share, category
"""

_PROFILE_FEATURES = ["Contract", "PaymentMethod", "InternetService", "SeniorCitizen", "PaperlessBilling"]
_LONG_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS category, Churn FROM {_PROFILE_TEXT}" for c in _PROFILE_FEATURES
)

TARGET_PROFILE_SQL = f"""
SELECT feature, category, Churn AS churn,
       round_even(count(*) / sum(count(*)) OVER (PARTITION BY feature, category) * 10000, 0) / 10000 AS share
FROM ({_LONG_PROFILE}) GROUP BY feature, category, Churn
"""

POSITIVE_PROFILE_SQL = f"SELECT feature, category, share FROM ({TARGET_PROFILE_SQL}) WHERE churn = 'Yes'"

CLASS_BALANCE_SQL = f"""
SELECT Churn AS churn, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM {_PROFILE_TEXT} GROUP BY Churn ORDER BY churn
"""

RATE_BY_GROUP_SQL = f"""
SELECT Contract, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned,
       count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS churn_rate
FROM {_PROFILE_TEXT} GROUP BY Contract ORDER BY churn_rate DESC
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT MonthlyCharges AS v FROM subscriber_records WHERE MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges)),
s AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / 30 AS lower,
             CASE WHEN i = 29 THEN hi ELSE lo + (i + 1) * (hi - lo) / 30 END AS upper
      FROM s, range(30) t(i))
SELECT b.bin, b.lower, b.upper,
       CAST((SELECT count(*) FROM v WHERE v.v >= b.lower AND (v.v < b.upper OR (b.bin = 29 AND v.v <= b.upper))) AS BIGINT) AS count
FROM b ORDER BY bin
"""

_CATEGORICAL = ["MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
                "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaymentMethod"]

UNSEEN_CATEGORIES_SQL = f"""
WITH n AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, {strip_sql(c)} AS category FROM scoring_batch" for c in _CATEGORICAL)}),
k AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, {strip_sql(c)} AS category FROM subscriber_records" for c in _CATEGORICAL)})
SELECT feature, category, CAST(count(*) AS BIGINT) AS rows FROM n
WHERE category IS NOT NULL AND (feature, category) NOT IN (SELECT (feature, category) FROM k WHERE category IS NOT NULL)
GROUP BY feature, category
"""

SELECT_COLUMNS_SQL = """
SELECT column_name, CAST(column_index AS INTEGER) AS position
FROM (SELECT column_name, row_number() OVER () AS column_index, column_type
      FROM (DESCRIBE subscriber_records))
WHERE column_type = 'VARCHAR' AND column_name <> 'customerID'
"""

INGEST_SUBSCRIBER_FILE_SQL = f"""
SELECT {", ".join(_RAW)}, blank AS TotalCharges_missing_raw, num AS TotalCharges_num FROM {AUDIT}
"""

EDA_AUDIT_REPORT_SQL = f"""
SELECT 'quality' AS section, CAST(NULL AS VARCHAR) AS feature, CAST(NULL AS VARCHAR) AS category, metric, value
FROM ({QUALITY_SUMMARY_SQL})
UNION ALL SELECT 'rare', feature, category, 'share', share FROM ({RARE_CATEGORIES_SQL})
UNION ALL SELECT 'profile', feature, category, 'churn_share', share FROM ({POSITIVE_PROFILE_SQL})
"""

CHURN_BY_TENURE_BAND_SQL = f"""
SELECT tenure_band, band_order, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned,
       count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS churn_rate
FROM (SELECT Churn,
        CASE WHEN tenure IS NULL THEN NULL WHEN tenure < 0 THEN 'negative' WHEN tenure = 0 THEN '0'
             WHEN tenure > 72 THEN 'over 72'
             ELSE CAST(CAST(floor((tenure - 1) / 12) * 12 + 1 AS INTEGER) AS VARCHAR) || '-' ||
                  CAST(CAST(floor((tenure - 1) / 12) * 12 + 12 AS INTEGER) AS VARCHAR) END AS tenure_band,
        CAST(CASE WHEN tenure IS NULL THEN NULL WHEN tenure < 0 THEN -1 WHEN tenure = 0 THEN 0 WHEN tenure > 72 THEN 7
             ELSE floor((tenure - 1) / 12) + 1 END AS INTEGER) AS band_order
      FROM {_PROFILE_TEXT})
GROUP BY tenure_band, band_order ORDER BY band_order
"""

DUPLICATE_VERSION_DIFF_SQL = f"""
WITH v AS (SELECT DISTINCT {_ALL} FROM {NORMALIZED}),
k AS (SELECT customerID, count(*) AS versions FROM v GROUP BY customerID HAVING count(*) > 1),
l AS ({" UNION ALL ".join(f"SELECT customerID, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM v WHERE customerID IN (SELECT customerID FROM k)" for c in ATTRIBUTE_NAMES)}),
d AS (SELECT customerID, column_name, count(*) AS distinct_values FROM (SELECT DISTINCT customerID, column_name, value FROM l) GROUP BY ALL)
SELECT d.customerID, d.column_name, CAST(k.versions AS BIGINT) AS versions, CAST(d.distinct_values AS BIGINT) AS distinct_values
FROM d JOIN k USING (customerID) WHERE d.distinct_values > 1
"""

RETENTION_CURVE_SQL = f"""
WITH counts AS (
  SELECT {strip_sql('Contract')} AS Contract, tenure, count(*) AS n, count(*) FILTER (WHERE {strip_sql('Churn')} = 'Yes') AS churned
  FROM subscriber_records WHERE {strip_sql('Churn')} IN ('Yes', 'No') AND tenure >= 0 GROUP BY ALL),
risk AS (SELECT *, CAST(sum(n) OVER (PARTITION BY Contract ORDER BY tenure DESC) AS BIGINT) AS at_risk FROM counts)
SELECT Contract, tenure, at_risk, churned,
       list_product(list(1 - churned / at_risk) OVER (PARTITION BY Contract ORDER BY tenure)) AS retained
FROM risk
"""
