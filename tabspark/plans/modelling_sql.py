"""Reference SQL (DuckDB dialect) for the feature jobs whose results are fully determined."""

from tabspark.plans.audit_sql import binary_sql, nonan_sql, number_sql, strip_sql

_CATEGORICAL = ["MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
                "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaymentMethod"]
_BINARY_TEXT = ["gender", "Partner", "Dependents", "PhoneService", "PaperlessBilling"]

ELIGIBLE = f"""
(SELECT * FROM (SELECT customerID,
   CAST(CASE {strip_sql('Churn')} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS label,
   {", ".join(f"{binary_sql(c)} AS {c}" for c in _BINARY_TEXT)},
   SeniorCitizen, tenure, {nonan_sql('MonthlyCharges')} AS MonthlyCharges,
   coalesce({number_sql('TotalCharges')}, 0.0) AS TotalCharges,
   {", ".join(f"{strip_sql(c)} AS {c}" for c in _CATEGORICAL)}
 FROM subscriber_records)
 WHERE label IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in [*_BINARY_TEXT, "SeniorCitizen", "tenure", "MonthlyCharges"])})
"""

STANDARDIZE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, avg({c}) AS mean, "
    f"CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM {ELIGIBLE}"
    for c in ["tenure", "MonthlyCharges", "TotalCharges"]
)

ONE_HOT_SQL = f"""
SELECT feature, category, CAST(8 + row_number() OVER (ORDER BY block, category) AS INTEGER) AS slot
FROM (SELECT DISTINCT feature, block, category FROM (
  {" UNION ALL ".join(f"SELECT '{c}' AS feature, {i} AS block, coalesce({c}, 'nan') AS category FROM {ELIGIBLE}" for i, c in enumerate(_CATEGORICAL))}))
"""

_NUMERIC = ["tenure", "MonthlyCharges", "TotalCharges"]


def _cleaned(table: str) -> str:
    return (
        f"(SELECT tenure, {nonan_sql('MonthlyCharges')} AS MonthlyCharges, coalesce({number_sql('TotalCharges')}, 0.0) AS TotalCharges, "
        + ", ".join(f"{strip_sql(c)} AS {c}" for c in _CATEGORICAL)
        + f" FROM {table})"
    )


_REF = _cleaned("subscriber_records")
_NEW = _cleaned("scoring_batch")

FEATURE_DRIFT_SQL = (
    " UNION ALL ".join(
        f"SELECT '{c}' AS feature, 'numeric' AS kind, (SELECT count(*) FROM {_REF}) AS baseline_rows, "
        f"(SELECT count(*) FROM {_NEW}) AS new_rows, "
        f"CASE WHEN (SELECT stddev_pop({c}) FROM {_REF}) > 0 THEN ((SELECT avg({c}) FROM {_NEW}) - (SELECT avg({c}) FROM {_REF})) "
        f"/ (SELECT stddev_pop({c}) FROM {_REF}) END AS mean_shift, CAST(NULL AS DOUBLE) AS psi"
        for c in _NUMERIC
    )
    + " UNION ALL "
    + " UNION ALL ".join(
        f"""SELECT '{c}', 'categorical', (SELECT count(*) FROM {_REF}), (SELECT count(*) FROM {_NEW}), NULL,
  sum((coalesce(n.s, 0) - coalesce(r.s, 0)) * ln((coalesce(n.s, 0) + 0.0001) / (coalesce(r.s, 0) + 0.0001)))
FROM (SELECT {c} AS v, count(*) / (SELECT count(*) FROM {_REF}) AS s FROM {_REF} GROUP BY 1) r
FULL JOIN (SELECT {c} AS v, count(*) / (SELECT count(*) FROM {_NEW}) AS s FROM {_NEW} GROUP BY 1) n
  ON r.v IS NOT DISTINCT FROM n.v"""
        for c in _CATEGORICAL
    )
)
