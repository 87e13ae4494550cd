"""Plain-SQL statements of what the balance-risk jobs return.

Written for DuckDB over the landed tables registered as views under their
names; the tests compare each with its Spark job. Timestamps come out as naive
UTC values.
"""

# Landed change messages, one row per message id, decoded step by step.
CHANGE_FEED_STEPS = r"""
msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp", value
  FROM redis_changes
),
txt AS (SELECT *, try(decode(value)) AS t FROM msg),
outer_obj AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS o FROM txt
),
elem AS (SELECT *, json_extract_string(o, '$.zSetEntries[0].element') AS element FROM outer_obj),
raw AS (
  SELECT *,
    CASE WHEN regexp_full_match(element, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
         THEN try(from_base64(element)) END AS b
  FROM elem
),
doc AS (SELECT *, try(decode(b)) AS d FROM raw),
doc_obj AS (
  SELECT *, CASE WHEN d IS NOT NULL AND json_valid(d) AND json_type(d) = 'OBJECT' THEN d END AS dobj FROM doc
),
decoded AS (
  SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS ts,
    dobj ->> '$.customerName' AS customerName, dobj ->> '$.email' AS email,
    dobj ->> '$.phone' AS phone, dobj ->> '$.birthDay' AS birthDay,
    CASE
      WHEN o IS NULL THEN 'bad_json'
      WHEN element IS NULL THEN 'no_entries'
      WHEN b IS NULL THEN 'bad_base64'
      WHEN dobj IS NULL THEN 'bad_document'
      WHEN dobj ->> '$.email' IS NULL OR dobj ->> '$.birthDay' IS NULL THEN 'not_customer'
    END AS reason
  FROM doc_obj
),
customers AS (
  SELECT "partition", "offset", ts, customerName, email, phone, birthDay,
         split_part(birthDay, '-', 1) AS birthYear
  FROM decoded WHERE reason IS NULL
)"""

# Landed risk messages, one row per message id, decoded.
RISK_STEPS = r"""
rmsg AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp", value
  FROM risk_events
),
rtxt AS (SELECT *, try(decode(value)) AS t FROM rmsg),
robj AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS o FROM rtxt
),
risk AS (
  SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS ts,
    o ->> '$.customer' AS customer,
    CASE WHEN json_type(o, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN CAST(o ->> '$.score' AS FLOAT) END AS score,
    o ->> '$.riskDate' AS riskDate,
    CASE
      WHEN o IS NULL THEN 'bad_json'
      WHEN o ->> '$.customer' IS NULL THEN 'no_customer'
      WHEN json_type(o, '$.score') IS NULL
           OR json_type(o, '$.score') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN 'bad_score'
      WHEN o ->> '$.riskDate' IS NULL THEN 'no_risk_date'
    END AS reason
  FROM robj
)"""

LATEST_PROFILE_STEP = r"""
latest_profile AS (
  SELECT email, customerName, phone, birthDay, birthYear, ts AS updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
        FROM customers)
  WHERE rn = 1
)"""

CUSTOMER_BIRTH_YEARS_SQL = f"WITH {CHANGE_FEED_STEPS}\nSELECT email, birthYear FROM customers"

RISK_SCORES_SQL = f"WITH {RISK_STEPS}\nSELECT customer, score FROM risk"

CHANGE_FEED_QUARANTINE_SQL = (
    f"WITH {CHANGE_FEED_STEPS}\nSELECT \"partition\", \"offset\", reason FROM decoded WHERE reason IS NOT NULL")

RISK_EVENT_QUARANTINE_SQL = (
    f"WITH {RISK_STEPS}\nSELECT \"partition\", \"offset\", reason FROM risk WHERE reason IS NOT NULL")

RISK_ENRICHMENT_SQL = f"""WITH {CHANGE_FEED_STEPS}, {RISK_STEPS}
SELECT r.customer, r.score, c.email, c.birthYear
FROM risk r JOIN customers c ON r.customer = c.email"""

RISK_BY_BIRTH_YEAR_SQL = f"""WITH {CHANGE_FEED_STEPS}, {RISK_STEPS}
SELECT c.birthYear, count(*) AS n, avg(r.score::DOUBLE) AS avg_score,
       min(r.score) AS min_score, max(r.score) AS max_score
FROM risk r JOIN customers c ON r.customer = c.email
GROUP BY c.birthYear"""

LATEST_CUSTOMER_PROFILE_SQL = f"WITH {CHANGE_FEED_STEPS}, {LATEST_PROFILE_STEP}\nSELECT * FROM latest_profile"

STATIC_ENRICHMENT_SQL = f"""WITH {CHANGE_FEED_STEPS}, {LATEST_PROFILE_STEP}, {RISK_STEPS}
SELECT r."partition", r."offset", r.customer, r.score, p.birthYear
FROM risk r JOIN latest_profile p ON r.customer = p.email"""

PROFILE_HISTORY_SQL = f"""WITH {CHANGE_FEED_STEPS},
ordered AS (
  SELECT *,
    lag(customerName) OVER w AS p_name, lag(phone) OVER w AS p_phone, lag(birthDay) OVER w AS p_bd,
    row_number() OVER w AS rn
  FROM customers
  WINDOW w AS (PARTITION BY email ORDER BY ts, "partition", "offset")
),
starts AS (
  SELECT * FROM ordered
  WHERE rn = 1 OR customerName IS DISTINCT FROM p_name OR phone IS DISTINCT FROM p_phone
        OR birthDay IS DISTINCT FROM p_bd
)
SELECT email,
  CAST(row_number() OVER v AS INTEGER) AS version,
  customerName, phone, birthDay,
  ts AS valid_from,
  lead(ts) OVER v AS valid_to,
  lead(ts) OVER v IS NULL AS is_current
FROM starts
WINDOW v AS (PARTITION BY email ORDER BY ts, "partition", "offset")"""

LATEST_RISK_BY_CUSTOMER_SQL = f"""WITH {RISK_STEPS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY customer) AS n_messages
  FROM risk WHERE customer IS NOT NULL
)
SELECT customer, score, riskDate, n_messages, ts AS last_seen FROM ranked WHERE rn = 1"""

RISK_SCORE_RUNNING_STATS_SQL = f"""WITH {RISK_STEPS}
SELECT customer, count(*) AS n_messages, count(score) AS n_scored, avg(score::DOUBLE) AS avg_score,
       min(score) AS min_score, max(score) AS max_score
FROM risk WHERE customer IS NOT NULL GROUP BY customer"""

RISK_ORPHAN_SCORES_SQL = f"""WITH {CHANGE_FEED_STEPS}, {RISK_STEPS}
SELECT customer, count(*) AS n_messages, min(ts) AS first_seen, max(ts) AS last_seen
FROM risk
WHERE customer IS NOT NULL AND customer NOT IN (SELECT email FROM customers)
GROUP BY customer"""

CUSTOMERS_BY_BIRTH_YEAR_SQL = f"""WITH {CHANGE_FEED_STEPS}
SELECT birthYear, count(DISTINCT email) AS n_customers FROM customers GROUP BY birthYear"""

DAILY_RISK_BY_BIRTH_YEAR_SQL = f"""WITH {CHANGE_FEED_STEPS}, {LATEST_PROFILE_STEP}, {RISK_STEPS}
SELECT CAST(r.ts AS DATE) AS day, p.birthYear, count(*) AS n, count(r.score) AS n_scored,
       avg(r.score::DOUBLE) AS avg_score
FROM risk r JOIN latest_profile p ON r.customer = p.email
GROUP BY 1, 2"""

SCORE_HISTOGRAM_SQL = f"""WITH {RISK_STEPS}
SELECT CAST(ts AS DATE) AS day, score, count(*) AS n FROM risk WHERE score IS NOT NULL GROUP BY 1, 2"""

PROFILES_WITHOUT_SCORES_SQL = f"""WITH {CHANGE_FEED_STEPS}, {LATEST_PROFILE_STEP}, {RISK_STEPS}
SELECT email, birthYear FROM latest_profile
WHERE email NOT IN (SELECT customer FROM risk WHERE customer IS NOT NULL)"""

BALANCE_TESTS_SQL = f"""WITH {CHANGE_FEED_STEPS}
SELECT "partition", "offset", dobj ->> '$.token' AS token, dobj ->> '$.customer' AS customer,
  CASE WHEN json_type(dobj, '$.startTime') IN ('BIGINT', 'UBIGINT')
       THEN epoch_ms(CAST(dobj ->> '$.startTime' AS BIGINT)) END AS started_at,
  CASE WHEN json_type(dobj, '$.testTime') IN ('BIGINT', 'UBIGINT')
       THEN CAST(dobj ->> '$.testTime' AS BIGINT) END AS test_time,
  CASE WHEN json_type(dobj, '$.stepPoints') = 'ARRAY'
            AND len(list_filter(json_type(dobj, '$.stepPoints[*]'), lambda t: t NOT IN ('BIGINT', 'UBIGINT'))) = 0
       THEN CAST(dobj -> '$.stepPoints' AS BIGINT[]) END AS step_points
FROM doc_obj WHERE dobj ->> '$.token' IS NOT NULL AND dobj ->> '$.customer' IS NOT NULL"""

CUSTOMER_RISK_TREND_SQL = f"""WITH {RISK_STEPS}
SELECT customer, count(*) AS n_scored, first(score ORDER BY ts, "partition", "offset") AS first_score,
       last(score ORDER BY ts, "partition", "offset") AS last_score,
       CASE WHEN min(ts) < max(ts)
            THEN regr_slope(score::DOUBLE, epoch_us(ts)::DOUBLE) * 86400000000 END AS slope_per_day
FROM risk WHERE customer IS NOT NULL AND score IS NOT NULL GROUP BY customer"""

RISK_SCORE_TESTS_SQL = f"""WITH {CHANGE_FEED_STEPS}, {RISK_STEPS},
sent AS (
  SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS ts, dobj ->> '$.token' AS token, dobj ->> '$.customer' AS customer,
    CASE WHEN json_type(dobj, '$.testTime') IN ('BIGINT', 'UBIGINT') THEN CAST(dobj ->> '$.testTime' AS BIGINT) END AS test_time
  FROM doc_obj WHERE dobj ->> '$.token' IS NOT NULL AND dobj ->> '$.customer' IS NOT NULL
),
tests AS (SELECT DISTINCT ON (customer, token) * FROM sent ORDER BY customer, token, ts, "partition", "offset"),
scores AS (SELECT "partition", "offset", ts, customer, score FROM risk WHERE customer IS NOT NULL AND score IS NOT NULL),
pairs AS (
  SELECT s."partition" AS p, s."offset" AS o, t.*, row_number() OVER (
      PARTITION BY s."partition", s."offset" ORDER BY t.ts DESC, t."partition" DESC, t."offset" DESC) AS back
  FROM scores s JOIN tests t ON t.customer = s.customer AND t.ts <= s.ts
),
four AS (
  SELECT p, o, count(*) AS n, list(token ORDER BY back DESC) AS tokens, avg(test_time) AS avg_test_time
  FROM pairs WHERE back <= 4 GROUP BY p, o
)
SELECT s."partition", s."offset", s.customer, s.score, coalesce(n, 0) AS n_tests, coalesce(tokens, []) AS tokens, avg_test_time
FROM scores s LEFT JOIN four ON o = s."offset" AND p = s."partition" """
