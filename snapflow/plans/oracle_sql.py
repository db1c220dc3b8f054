"""Plain SQL statements of what the survey queries return, for cross-checking with another engine.

They are written for a SQL engine that has the Parquet tables registered as views under
their own names (``survey_history``, ``revision_history``); they express results, not the
distributed plans the jobs use.
"""

from snapflow.survey import SURVEY_COLUMN_NAMES

_REST = [c for c in SURVEY_COLUMN_NAMES if c not in ("id", "rating_lastUpdate", "datalog")]
VERSION_ORDER_SQL = ", ".join(f'"{c}" DESC NULLS LAST' for c in ["rating_lastUpdate", "datalog", *_REST])
SURVEY_COLS_SQL = ", ".join(f'"{c}"' for c in SURVEY_COLUMN_NAMES)

CURRENT_SURVEYS_SQL = f"""
SELECT {SURVEY_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {VERSION_ORDER_SQL}) AS rn
  FROM survey_history) AS ranked
WHERE rn = 1
"""

RANK_VERSIONS_SQL = f"""
SELECT {SURVEY_COLS_SQL},
       CAST(row_number() OVER (PARTITION BY id ORDER BY {VERSION_ORDER_SQL}) AS INTEGER) AS version_rank
FROM survey_history
"""

CURRENT_REVISIONS_SQL = f"""
WITH cur AS ({CURRENT_SURVEYS_SQL})
SELECT DISTINCT r.* FROM revision_history r
WHERE EXISTS (SELECT 1 FROM cur c WHERE c.id = r.satisfaction_survey_id
              AND c.datalog = r.satisfaction_survey_datalog
              AND c."rating_lastUpdate" = r."satisfaction_survey_rating_lastUpdate")
"""

CURRENT_REVISIONS_NULL_SAFE_SQL = f"""
WITH cur AS ({CURRENT_SURVEYS_SQL})
SELECT DISTINCT r.* FROM revision_history r
WHERE EXISTS (SELECT 1 FROM cur c WHERE c.id IS NOT DISTINCT FROM r.satisfaction_survey_id
              AND c.datalog IS NOT DISTINCT FROM r.satisfaction_survey_datalog
              AND c."rating_lastUpdate" IS NOT DISTINCT FROM r."satisfaction_survey_rating_lastUpdate")
"""

DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM survey_history"

DISTINCT_REVISIONS_SQL = "SELECT DISTINCT * FROM revision_history"

ORPHAN_REVISIONS_SQL = """
SELECT DISTINCT r.* FROM revision_history r
WHERE NOT EXISTS (SELECT 1 FROM survey_history s WHERE s.id = r.satisfaction_survey_id
                  AND s.datalog = r.satisfaction_survey_datalog
                  AND s."rating_lastUpdate" = r."satisfaction_survey_rating_lastUpdate")
"""

REVERSED_SURVEYS_SQL = f"""
SELECT id, store_id, "transactionId", rating_value, datalog FROM ({CURRENT_SURVEYS_SQL}) c
WHERE reversed
"""

_NPS_AGGS = """
  count(*) AS responses,
  count(*) FILTER (WHERE rating_value BETWEEN 0 AND 10) AS valid,
  count(*) FILTER (WHERE rating_value BETWEEN 9 AND 10) AS promoters,
  count(*) FILTER (WHERE rating_value BETWEEN 7 AND 8) AS passives,
  count(*) FILTER (WHERE rating_value BETWEEN 0 AND 6) AS detractors"""

_NPS = "CASE WHEN valid > 0 THEN CAST(100.0 AS DOUBLE) * (promoters - detractors) / valid END AS nps"


def _nps_by(key_expr: str, key_name: str) -> str:
    return f"""
SELECT {key_name}, responses, valid, promoters, passives, detractors, {_NPS} FROM (
  SELECT {key_expr} AS {key_name}, {_NPS_AGGS}
  FROM ({CURRENT_SURVEYS_SQL}) c GROUP BY 1) g
"""


_MONTH = "CAST(date_trunc('month', timezone('UTC', \"rating_dateTime\")) AS DATE)"

NPS_BY_STORE_SQL = _nps_by("store_id", "store_id")
NPS_BY_EMPLOYEE_SQL = _nps_by("employee_id", "employee_id")
NPS_BY_SOURCE_SQL = _nps_by("rating_source", "rating_source")
NPS_BY_JOURNEY_SQL = _nps_by("lower(trim(journey))", "journey")
NPS_BY_MONTH_SQL = _nps_by(_MONTH, "month")

NPS_BY_STORE_MONTH_SQL = f"""
SELECT store_id, month, responses, valid, promoters, passives, detractors, {_NPS} FROM (
  SELECT store_id, {_MONTH} AS month, {_NPS_AGGS}
  FROM ({CURRENT_SURVEYS_SQL}) c GROUP BY 1, 2) g
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT rating_value, count(*) AS n, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM ({CURRENT_SURVEYS_SQL}) c GROUP BY rating_value
"""

STORE_RANK_BY_NPS_SQL = f"""
SELECT store_id, valid, nps,
       CAST(row_number() OVER (ORDER BY nps DESC, valid DESC, store_id ASC) AS INTEGER) AS rank
FROM (SELECT store_id, valid, {_NPS} FROM (
        SELECT store_id, {_NPS_AGGS} FROM ({CURRENT_SURVEYS_SQL}) c
        WHERE store_id IS NOT NULL GROUP BY store_id) g
      WHERE valid >= 30) s
"""

CUSTOMER_RESPONSE_HISTORY_SQL = f"""
SELECT customer_id, count(*) AS n_surveys,
       count(*) FILTER (WHERE rating_value BETWEEN 0 AND 10) AS n_valid,
       avg(CAST(rating_value AS DOUBLE)) FILTER (WHERE rating_value BETWEEN 0 AND 10) AS avg_rating,
       count(*) FILTER (WHERE rating_value BETWEEN 0 AND 6) AS n_detractor,
       min("rating_dateTime") AS first_response, max("rating_dateTime") AS last_response
FROM ({CURRENT_SURVEYS_SQL}) c WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

TRANSACTIONS_WITH_SEVERAL_SURVEYS_SQL = """
SELECT "transactionId", count(DISTINCT id) AS n_surveys, min(id) AS first_id, max(id) AS last_id
FROM survey_history WHERE "transactionId" IS NOT NULL AND id IS NOT NULL
GROUP BY "transactionId" HAVING count(DISTINCT id) > 1
"""

DETRACTOR_WORKLIST_SQL = f"""
SELECT id, store_id, rating_value, "rating_dateTime", rating_comment FROM ({CURRENT_SURVEYS_SQL}) c
WHERE id IS NOT NULL AND rating_value BETWEEN 0 AND 6
  AND NOT EXISTS (SELECT 1 FROM revision_history r WHERE r.satisfaction_survey_id = c.id
                  AND r.satisfaction_survey_datalog = c.datalog
                  AND r."satisfaction_survey_rating_lastUpdate" = c."rating_lastUpdate")
"""

CURRENT_STATE_AS_OF_SQL = f"""
SELECT {SURVEY_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {VERSION_ORDER_SQL}) AS rn
  FROM survey_history WHERE datalog < TIMESTAMPTZ '2024-07-01 00:00:00+00') AS ranked
WHERE rn = 1
"""

RATING_CHANGES_SQL = f"""
WITH r AS ({CURRENT_REVISIONS_SQL}),
s AS (
  SELECT CASE WHEN regexp_full_match(trim(revisions_history_rating_old), '[0-9]+')
              THEN TRY_CAST(trim(revisions_history_rating_old) AS INTEGER) END AS old_rating,
         CASE WHEN regexp_full_match(trim(revisions_history_rating_new), '[0-9]+')
              THEN TRY_CAST(trim(revisions_history_rating_new) AS INTEGER) END AS new_rating
  FROM r)
SELECT old_rating, new_rating, count(*) AS n FROM s
WHERE old_rating BETWEEN 0 AND 10 AND new_rating BETWEEN 0 AND 10 AND old_rating <> new_rating
GROUP BY 1, 2
"""

_WEEK = "CAST(date_trunc('week', timezone('UTC', \"rating_dateTime\")) AS DATE)"

NPS_BY_STORE_WEEK_SQL = f"""
SELECT store_id, week, responses, valid, promoters, passives, detractors, {_NPS} FROM (
  SELECT store_id, {_WEEK} AS week, {_NPS_AGGS}
  FROM ({CURRENT_SURVEYS_SQL}) c GROUP BY 1, 2) g
"""


def _time(x: str) -> str:
    """SQL for the source time rule: plain text is UTC, ISO-8601 needs Z or an offset, else null."""
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})') "
            f"THEN TRY_CAST({x} AS TIMESTAMPTZ) END")


_SNAPSHOT_COLUMNS = ('amount, customer, datalog, employee, "externalId", extras, id, journey, rating, reversed, '
                     'revisions, store, "timestamp", "transactionId", "type"')

REPLAYED_BATCHES_SQL = f"""
SELECT id, datalog, "transactionId", count(*) AS copies FROM snapshots
GROUP BY {_SNAPSHOT_COLUMNS} HAVING count(*) > 1
"""

SURVEY_VERSION_COUNTS_SQL = f"""
SELECT id, count(*) AS n_rows, count(DISTINCT dl) AS n_batches, count(DISTINCT lu) AS n_versions,
       min(dl) AS first_landed, max(dl) AS last_landed
FROM (SELECT id, {_time("datalog")} AS dl, {_time("rating.lastUpdate")} AS lu FROM snapshots) s
GROUP BY id
"""

SELECT_WINDOW_SQL = f"""
SELECT id, "transactionId", datalog, "rating_dateTime" FROM (
  SELECT id, "transactionId", datalog, {_time('rating."dateTime"')} AS "rating_dateTime" FROM snapshots) s
WHERE CAST(timezone('UTC', "rating_dateTime") AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-05'
"""

LANDING_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', {_time("datalog")}) AS DATE) AS day FROM snapshots),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM days)
SELECT CAST(g.day AS DATE) AS day
FROM span, LATERAL (SELECT unnest(generate_series(span.lo, span.hi, INTERVAL 1 DAY)) AS day) g
WHERE CAST(g.day AS DATE) NOT IN (SELECT day FROM days WHERE day IS NOT NULL)
"""

_VALID_CURSOR = ("CASE WHEN regexp_full_match(last_process, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                 "THEN CAST(try_strptime(last_process, '%Y-%m-%d') AS DATE) END")

CURSOR_STATE_SQL = f"""
SELECT source,
       arg_max(d, (written_at, d)) FILTER (WHERE d IS NOT NULL) AS "cursor",
       count(*) AS n_rows,
       count(*) FILTER (WHERE d IS NULL) AS n_invalid
FROM (SELECT source, written_at, {_VALID_CURSOR} AS d FROM cursor_log) c
GROUP BY source
"""

BACKFILL_WINDOWS_SQL = f"""
WITH state AS ({CURSOR_STATE_SQL}),
starts AS (SELECT source, coalesce("cursor", DATE '2024-01-01') AS s FROM state)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY date_from) AS INTEGER) AS window_no,
       date_from, least(CAST(date_from + INTERVAL 5 DAY AS DATE), DATE '2025-01-10') AS date_to
FROM (SELECT source, CAST(unnest(generate_series(s, DATE '2025-01-10', INTERVAL 5 DAY)) AS DATE) AS date_from
      FROM starts WHERE s <= DATE '2025-01-10') w
"""

PLAN_WINDOWS_SQL = f"""
WITH state AS ({CURSOR_STATE_SQL})
SELECT source, date_from, least(CAST(date_from + INTERVAL 5 DAY AS DATE), DATE '2025-01-10') AS date_to
FROM (SELECT source, coalesce("cursor", DATE '2024-01-01') AS date_from FROM state) s
WHERE date_from <= DATE '2025-01-10'
"""

_CUR = f"({CURRENT_SURVEYS_SQL})"
_HOURS = "(epoch_us(\"rating_dateTime\") - epoch_us(\"timestamp\")) / 3600000000.0"

LATE_ARRIVALS_SQL = f"""
WITH first AS (SELECT id, min(datalog) AS first_landed FROM survey_history WHERE id IS NOT NULL GROUP BY id)
SELECT c.id, c.store_id, c."rating_dateTime", f.first_landed,
       CAST(floor((epoch_us(f.first_landed) - epoch_us(c."rating_dateTime")) / 86400000000.0) AS INTEGER) AS delay_days
FROM {_CUR} c JOIN first f ON c.id = f.id
WHERE c."rating_dateTime" IS NOT NULL
  AND epoch_us(f.first_landed) - epoch_us(c."rating_dateTime") > 7 * 86400000000
"""

RESPONSE_DELAY_BY_STORE_SQL = f"""
SELECT store_id, count(d) AS n, avg(d) AS avg_hours, max(d) AS max_hours
FROM (SELECT store_id, CASE WHEN "timestamp" IS NOT NULL AND "rating_dateTime" IS NOT NULL THEN {_HOURS} END AS d
      FROM {_CUR} c) x
GROUP BY store_id
"""

REPEAT_DETRACTORS_SQL = f"""
SELECT customer_id, count(*) AS n_detractor, count(DISTINCT store_id) AS n_stores, max("rating_dateTime") AS last_detractor_at
FROM {_CUR} c WHERE customer_id IS NOT NULL AND rating_value BETWEEN 0 AND 6
GROUP BY customer_id HAVING count(*) >= 2
"""

_PLAIN_AT = ("CASE WHEN regexp_full_match(\"revisions_dateTime\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
             "THEN CAST(try_strptime(\"revisions_dateTime\", '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' END")

REVISION_ACTIVITY_BY_OPERATOR_SQL = f"""
SELECT "revisions_callOperator", count(*) AS n_revisions, count(DISTINCT satisfaction_survey_id) AS n_surveys,
       count(revisions_history_rating_new) AS n_rating_edits, min(rev_at) AS first_at, max(rev_at) AS last_at
FROM (SELECT *, {_PLAIN_AT} AS rev_at FROM ({CURRENT_REVISIONS_SQL}) r) x
GROUP BY "revisions_callOperator"
"""

REVISION_TURNAROUND_SQL = f"""
WITH firsts AS (
  SELECT satisfaction_survey_id AS id, min(rev_at) AS first_revision_at
  FROM (SELECT *, {_PLAIN_AT} AS rev_at FROM ({CURRENT_REVISIONS_SQL}) r) x
  WHERE rev_at IS NOT NULL GROUP BY 1)
SELECT c.id, c.store_id, f.first_revision_at,
       (epoch_us(f.first_revision_at) - epoch_us(c."rating_dateTime")) / 3600000000.0 AS hours
FROM {_CUR} c JOIN firsts f ON c.id = f.id
WHERE c."rating_dateTime" IS NOT NULL
"""

_NPS3_AGGS = """
  count(*) FILTER (WHERE rating_value BETWEEN 0 AND 10) AS valid,
  count(*) FILTER (WHERE rating_value BETWEEN 9 AND 10) AS promoters,
  count(*) FILTER (WHERE rating_value BETWEEN 0 AND 6) AS detractors"""

EMPLOYEE_SCORECARD_SQL = f"""
SELECT store_id, employee_id, valid, nps,
       CAST(row_number() OVER (PARTITION BY store_id ORDER BY nps DESC, valid DESC, employee_id ASC) AS INTEGER) AS store_rank
FROM (SELECT store_id, employee_id, valid, {_NPS} FROM (
        SELECT store_id, employee_id, {_NPS3_AGGS} FROM {_CUR} c
        WHERE store_id IS NOT NULL AND employee_id IS NOT NULL GROUP BY 1, 2) g
      WHERE valid >= 5) s
"""

STORE_MONTH_TREND_SQL = f"""
SELECT store_id, month, nps, prev_nps, nps - prev_nps AS delta FROM (
  SELECT store_id, month, nps, lag(nps) OVER (PARTITION BY store_id ORDER BY month) AS prev_nps FROM (
    SELECT store_id, month, {_NPS} FROM (
      SELECT store_id, {_MONTH} AS month, {_NPS3_AGGS} FROM {_CUR} c
      WHERE store_id IS NOT NULL AND "rating_dateTime" IS NOT NULL GROUP BY 1, 2) g
    WHERE valid >= 1) s) t
"""

NPS_CUBE_STORE_JOURNEY_SQL = f"""
SELECT CASE g0 WHEN 0 THEN 'store_journey' WHEN 1 THEN 'store'
            WHEN 2 THEN 'journey' ELSE 'all' END AS level,
       store_id, journey, valid, {_NPS}
FROM (SELECT store_id, journey, grouping(store_id, journey) AS g0, {_NPS3_AGGS}
      FROM (SELECT store_id, lower(trim(journey)) AS journey, rating_value FROM {_CUR} c) x
      GROUP BY CUBE (store_id, journey)) y
"""


def _path(base: str, path: str) -> str:
    out = base
    for part in path.split("."):
        out = f"struct_extract({out}, '{part}')" if out else f'"{part}"'
    return out


def _list_text(lst: str) -> str:
    return (f"CASE WHEN {lst} IS NOT NULL THEN '[' || coalesce(array_to_string("
            f"list_transform({lst}, lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ', '), '') || ']' END")


def _flat(name: str, path: str, kind: str, base: str = "") -> str:
    if kind == "list":
        parent, field = path.rsplit(".", 1)
        lst = f"list_transform({_path(base, parent)}, lambda m: struct_extract(m, '{field}'))" if field == "description" else _path(base, path)
        return f'{_list_text(lst)} AS "{name}"'
    if kind == "time":
        return f'{_time(_path(base, path))} AS "{name}"'
    return f'{_path(base, path)} AS "{name}"'


def _flat_surveys() -> str:
    from snapflow.survey import SURVEY_COLUMNS
    return "SELECT " + ", ".join(_flat(n, p, k) for n, p, k in SURVEY_COLUMNS) + " FROM snapshots"


def _flat_revisions() -> str:
    from snapflow.survey import REVISION_ELEMENT_COLUMNS, REVISION_PARENT_COLUMNS
    parent = ", ".join(_flat(n, p, k) for n, p, k in REVISION_PARENT_COLUMNS)
    elems = []
    for n, p, k in REVISION_ELEMENT_COLUMNS:
        if k == "list" and p.endswith("positive"):
            elems.append(f'{_list_text(_path("rev", p))} AS "{n}"')
        else:
            elems.append(_flat(n, p, k, base="rev"))
    inner = f"SELECT {parent}, unnest(revisions) AS rev FROM snapshots WHERE len(revisions) > 0"
    names = ", ".join(f'"{n}"' for n, _, _ in REVISION_PARENT_COLUMNS)
    return f"SELECT {names}, {', '.join(elems)} FROM ({inner}) e"


FLATTEN_SURVEYS_SQL = _flat_surveys()
FLATTEN_REVISIONS_SQL = _flat_revisions()

CURRENT_FLAT_SNAPSHOTS_SQL = f"""
SELECT {SURVEY_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {VERSION_ORDER_SQL}) AS rn
  FROM ({FLATTEN_SURVEYS_SQL}) f) AS ranked
WHERE rn = 1
"""

LANDING_BATCH_COUNTS_SQL = f"""
SELECT dl AS datalog, sum(copies) AS n_rows, count(DISTINCT id) AS n_ids, sum(copies - 1) AS n_duplicates
FROM (SELECT id, {_time("datalog")} AS dl, count(*) AS copies FROM snapshots GROUP BY {_SNAPSHOT_COLUMNS}) g
GROUP BY dl
"""

_LAST_UPDATE = "struct_extract(rating, 'lastUpdate')"

STALE_REFETCHES_SQL = f"""
WITH s AS (SELECT id, {_time("datalog")} AS datalog, {_time(_LAST_UPDATE)} AS "rating_lastUpdate" FROM snapshots),
t AS (SELECT DISTINCT * FROM s WHERE id IS NOT NULL AND "rating_lastUpdate" IS NOT NULL),
b AS (SELECT id, datalog, max(max("rating_lastUpdate")) OVER (PARTITION BY id ORDER BY datalog
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM s WHERE id IS NOT NULL AND datalog IS NOT NULL GROUP BY id, datalog)
SELECT t.id, t.datalog, t."rating_lastUpdate", b.newest_before
FROM t JOIN b ON t.id = b.id AND t.datalog = b.datalog
WHERE t."rating_lastUpdate" < b.newest_before
"""

NPS_BY_DAY_ROLLING_SQL = f"""
WITH c AS (SELECT CAST(timezone('UTC', "rating_dateTime") AS DATE) AS day, rating_value FROM {_CUR} x
           WHERE "rating_dateTime" IS NOT NULL),
d AS (SELECT day, {_NPS3_AGGS} FROM c GROUP BY day),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
f AS (SELECT cal.day, coalesce(valid, 0) AS valid, coalesce(promoters, 0) AS promoters,
             coalesce(detractors, 0) AS detractors FROM cal LEFT JOIN d ON cal.day = d.day),
r AS (SELECT day, valid AS valid_day,
             CASE WHEN valid > 0 THEN CAST(100.0 AS DOUBLE) * (promoters - detractors) / valid END AS nps_day,
             sum(valid) OVER w AS v28, sum(promoters) OVER w AS p28, sum(detractors) OVER w AS d28
      FROM f WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW))
SELECT day, valid_day, nps_day, CASE WHEN v28 > 0 THEN CAST(100.0 AS DOUBLE) * (p28 - d28) / v28 END AS nps_28d FROM r
"""

STREAM_REVISION_FEED_SQL = f"""
WITH cur AS ({CURRENT_FLAT_SNAPSHOTS_SQL})
SELECT DISTINCT r.* FROM ({FLATTEN_REVISIONS_SQL}) r
WHERE EXISTS (SELECT 1 FROM cur c WHERE c.id = r.satisfaction_survey_id
              AND c.datalog = r.satisfaction_survey_datalog
              AND c."rating_lastUpdate" = r."satisfaction_survey_rating_lastUpdate")
"""

STREAM_NPS_BY_STORE_SQL = f"""
SELECT store_id, valid, promoters, detractors, {_NPS} FROM (
  SELECT store_id, {_NPS3_AGGS} FROM ({CURRENT_FLAT_SNAPSHOTS_SQL}) c GROUP BY store_id) g
"""

VALIDATE_SNAPSHOTS_SQL = f"""
WITH g AS (SELECT id, datalog, rating, store, count(*) AS copies FROM snapshots GROUP BY {_SNAPSHOT_COLUMNS}),
t AS (SELECT
  coalesce(sum(copies) FILTER (WHERE id IS NULL), 0) AS null_id,
  coalesce(sum(copies) FILTER (WHERE {_time("datalog")} IS NULL), 0) AS bad_datalog,
  coalesce(sum(copies) FILTER (WHERE struct_extract(rating, 'dateTime') IS NOT NULL
                                 AND {_time("struct_extract(rating, 'dateTime')")} IS NULL), 0) AS bad_response_time,
  coalesce(sum(copies) FILTER (WHERE {_time(_LAST_UPDATE)} IS NULL), 0) AS null_update_time,
  coalesce(sum(copies) FILTER (WHERE struct_extract(rating, 'value') NOT BETWEEN 0 AND 10), 0) AS score_out_of_range,
  coalesce(sum(copies) FILTER (WHERE store IS NULL OR struct_extract(store, 'id') IS NULL), 0) AS no_store,
  coalesce(sum(copies - 1), 0) AS duplicate_row
  FROM g)
SELECT rule, CAST(n AS BIGINT) AS n_rows FROM t
UNPIVOT (n FOR rule IN (null_id, bad_datalog, bad_response_time, null_update_time, score_out_of_range, no_store, duplicate_row))
"""

QUARANTINE_BAD_SNAPSHOTS_SQL = f"""
SELECT id, datalog, reasons FROM (
  SELECT id, datalog, list_filter([
      CASE WHEN id IS NULL THEN 'null_id' END,
      CASE WHEN {_time("datalog")} IS NULL THEN 'bad_datalog' END,
      CASE WHEN struct_extract(rating, 'value') NOT BETWEEN 0 AND 10 THEN 'score_out_of_range' END],
    lambda r: r IS NOT NULL) AS reasons
  FROM snapshots) q
WHERE len(reasons) > 0
"""

LANDING_LAG_PROFILE_SQL = f"""
WITH s AS (SELECT id, {_time("datalog")} AS dl, {_time("struct_extract(rating, 'dateTime')")} AS ans FROM snapshots
           WHERE id IS NOT NULL),
f AS (SELECT id, min(dl) AS first_landed FROM s WHERE dl IS NOT NULL GROUP BY id),
a AS (SELECT f.id, f.first_landed, min(s.ans) AS answered FROM f JOIN s ON s.id = f.id AND s.dl = f.first_landed
      GROUP BY f.id, f.first_landed)
SELECT CAST(CAST(timezone('UTC', first_landed) AS DATE) - CAST(timezone('UTC', answered) AS DATE) AS INTEGER) AS lag_days,
       count(*) AS n_surveys
FROM a GROUP BY 1
"""


def _motive_list(path: str) -> str:
    descs = f"list_transform({path}, lambda m: lower(trim(struct_extract(m, 'description'))))"
    return f"list_distinct(list_filter({descs}, lambda d: d IS NOT NULL AND d <> ''))"


_CURRENT_MOTIVES = f"""
SELECT id, store_id, polarity, unnest(motives) AS motive FROM (
  SELECT c.id, c.store_id, 'negative' AS polarity, {_motive_list("struct_extract(struct_extract(rating, 'motives'), 'negative')")} AS motives
  FROM cur c UNION ALL
  SELECT c.id, c.store_id, 'positive', {_motive_list("struct_extract(struct_extract(rating, 'motives'), 'positive')")}
  FROM cur c) m
"""

_CURRENT_WITH_LISTS = f"""
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {VERSION_ORDER_SQL}) AS rn
  FROM (SELECT {", ".join(_flat(n, p, k) for n, p, k in __import__("snapflow.survey", fromlist=["x"]).SURVEY_COLUMNS)}, rating
        FROM snapshots) f) r WHERE rn = 1)
"""

MOTIVE_COUNTS_SQL = f"""
WITH {_CURRENT_WITH_LISTS}
SELECT polarity, motive, count(*) AS n_surveys FROM ({_CURRENT_MOTIVES}) x GROUP BY polarity, motive
"""

MOTIVES_BY_STORE_SQL = f"""
WITH {_CURRENT_WITH_LISTS}
SELECT store_id, polarity, motive, count(*) AS n_surveys FROM ({_CURRENT_MOTIVES}) x GROUP BY store_id, polarity, motive
"""

TOP_NEGATIVE_MOTIVES_PER_STORE_SQL = f"""
WITH {_CURRENT_WITH_LISTS},
counts AS (SELECT store_id, motive, count(*) AS n_surveys FROM ({_CURRENT_MOTIVES}) x
           WHERE polarity = 'negative' GROUP BY store_id, motive),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY n_surveys DESC, motive ASC) AS INTEGER) AS rank
           FROM counts)
SELECT store_id, rank, motive, n_surveys FROM ranked WHERE rank <= 3
"""

MOTIVE_COOCCURRENCE_SQL = f"""
WITH {_CURRENT_WITH_LISTS},
neg AS (SELECT id, {_motive_list("struct_extract(struct_extract(rating, 'motives'), 'negative')")} AS ms FROM cur),
one AS (SELECT id, unnest(ms) AS m FROM neg)
SELECT a.m AS motive_a, b.m AS motive_b, count(*) AS n_surveys
FROM one a JOIN one b ON a.id = b.id AND a.m < b.m
GROUP BY 1, 2
"""

PAGE_COUNTS_SQL = """
WITH ok AS (
  SELECT source, date_from, date_to, page, request_id, fetched_at,
         CASE WHEN try(json_type(body)) = 'OBJECT' AND try(json_type(body, '$.records')) = 'ARRAY'
              THEN try(json_array_length(body, '$.records')) END AS n_records
  FROM api_pages WHERE status = 200 AND page IS NOT NULL),
first AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY source, date_from, date_to, page ORDER BY fetched_at, request_id) AS rn
  FROM ok) f WHERE rn = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source, date_from, date_to ORDER BY page) AS r FROM first),
done AS (SELECT source, date_from, date_to, count(*) AS pages, sum(n_records) AS records,
                CAST(min(page) FILTER (WHERE n_records = 0 AND page <= 24 AND r = page) AS INTEGER) AS last_page
         FROM ranked GROUP BY source, date_from, date_to),
req AS (SELECT source, date_from, date_to, count(*) AS requests, count(*) FILTER (WHERE status <> 200) AS failed
        FROM api_pages GROUP BY source, date_from, date_to)
SELECT req.source, req.date_from, req.date_to, requests, failed,
       CAST(coalesce(pages, 0) AS BIGINT) AS pages, CAST(coalesce(records, 0) AS BIGINT) AS records,
       last_page IS NOT NULL AS complete, last_page
FROM req LEFT JOIN done ON req.source = done.source AND req.date_from = done.date_from AND req.date_to = done.date_to
"""

ADVANCE_CURSOR_SQL = f"""
WITH state AS ({CURSOR_STATE_SQL}),
ahead AS (SELECT k.source, CAST(k.date_from AS DATE) AS f, CAST(k.date_to AS DATE) AS t, k.complete
          FROM ({PAGE_COUNTS_SQL}) k LEFT JOIN state s ON k.source = s.source WHERE s."cursor" IS NULL OR CAST(k.date_to AS DATE) > s."cursor"),
best AS (SELECT source, max(t) AS d FROM ahead a
         WHERE NOT EXISTS (SELECT 1 FROM ahead b WHERE b.source = a.source AND NOT b.complete AND (b.f, b.t) <= (a.f, a.t)) GROUP BY source),
srcs AS (SELECT source FROM state UNION SELECT source FROM api_pages)
SELECT x.source, s."cursor" AS old_cursor, coalesce(b.d, s."cursor") AS new_cursor,
       s."cursor" IS DISTINCT FROM coalesce(b.d, s."cursor") AS advanced
FROM srcs x LEFT JOIN state s ON x.source = s.source LEFT JOIN best b ON x.source = b.source
"""


def _state_sql(before: str) -> str:
    """Current surveys among those landed before a day."""
    return f"""SELECT {SURVEY_COLS_SQL} FROM survey_history WHERE datalog < TIMESTAMPTZ '{before} 00:00:00+00'
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY {VERSION_ORDER_SQL}) = 1"""


TRUSTED_TABLE_CHANGES_SQL = f"""
WITH before AS ({_state_sql("2024-07-01")}), after AS ({_state_sql("2024-08-01")})
SELECT CASE WHEN EXISTS (SELECT 1 FROM before b WHERE b.id IS NOT DISTINCT FROM c.id) THEN 'update' ELSE 'insert' END AS change, c.*
FROM (SELECT * FROM after EXCEPT SELECT * FROM before) c
"""

DETRACTOR_RECOVERY_SQL = f"""
WITH answers AS (
  SELECT *, lead("rating_dateTime") OVER w AS next_time, lead(rating_value) OVER w AS next_value
  FROM ({CURRENT_SURVEYS_SQL}) c
  WHERE customer_id IS NOT NULL AND "rating_dateTime" IS NOT NULL AND rating_value BETWEEN 0 AND 10
  WINDOW w AS (PARTITION BY customer_id ORDER BY "rating_dateTime", id NULLS LAST)),
taken AS (
  SELECT next_value, rating_value, EXISTS (
    SELECT 1 FROM revision_history r WHERE r.satisfaction_survey_id = a.id AND r.satisfaction_survey_datalog = a.datalog
      AND r."satisfaction_survey_rating_lastUpdate" = a."rating_lastUpdate"
      AND regexp_full_match(r."revisions_dateTime", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      AND TRY_CAST(r."revisions_dateTime" || '+00' AS TIMESTAMPTZ) < a.next_time) AS followed_up
  FROM answers a WHERE next_time IS NOT NULL AND rating_value <= 6)
SELECT f.followed_up, count(t.rating_value) AS n_answers, count(*) FILTER (WHERE t.next_value >= 7) AS n_recovered,
       avg(t.next_value - t.rating_value) AS avg_change
FROM (VALUES (true), (false)) f(followed_up) LEFT JOIN taken t ON t.followed_up = f.followed_up GROUP BY f.followed_up
"""

MOTIVE_TREND_BY_MONTH_SQL = f"""
WITH {_CURRENT_WITH_LISTS}
SELECT CAST(date_trunc('month', c."rating_dateTime") AS DATE) AS month, x.motive, count(*) AS n_surveys
FROM ({_CURRENT_MOTIVES}) x JOIN cur c ON c.id IS NOT DISTINCT FROM x.id WHERE x.polarity = 'negative' GROUP BY ALL
"""

CURSOR_LAG_SQL = f"""
SELECT s.source, s."cursor", date_diff('day', coalesce(s."cursor", DATE '2024-01-01'), DATE '2025-01-10') AS days_behind,
       (SELECT count(*) FROM ({BACKFILL_WINDOWS_SQL}) w WHERE w.source = s.source) AS windows_to_land
FROM ({CURSOR_STATE_SQL}) s
"""

CUSTOMER_FIRST_VS_REPEAT_NPS_SQL = f"""
WITH answers AS (
  SELECT customer_id, rating_value,
         CASE WHEN row_number() OVER (PARTITION BY customer_id ORDER BY "rating_dateTime", id NULLS LAST) = 1 THEN 'first' ELSE 'later' END AS answer
  FROM ({CURRENT_SURVEYS_SQL}) c
  WHERE customer_id IS NOT NULL AND "rating_dateTime" IS NOT NULL AND rating_value BETWEEN 0 AND 10)
SELECT k.answer, count(DISTINCT customer_id) AS n_customers, count(rating_value) AS n_answers, count(*) FILTER (WHERE rating_value >= 9) AS promoters,
       count(*) FILTER (WHERE rating_value <= 6) AS detractors,
       CASE WHEN count(rating_value) > 0 THEN CAST(100 AS DOUBLE) * (promoters - detractors) / n_answers END AS nps
FROM (VALUES ('first'), ('later')) k(answer) LEFT JOIN answers a ON a.answer = k.answer GROUP BY k.answer
"""

_BALANCE = "CASE WHEN {0} BETWEEN 9 AND 10 THEN 100.0 WHEN {0} BETWEEN 7 AND 8 THEN 0.0 WHEN {0} BETWEEN 0 AND 6 THEN -100.0 END"

MOTIVE_NPS_IMPACT_SQL = f"""
WITH {_CURRENT_WITH_LISTS},
mentions AS (SELECT DISTINCT x.id, x.polarity, x.motive FROM ({_CURRENT_MOTIVES}) x),
scored AS (SELECT id, CAST({_BALANCE.format("rating_value")} AS DOUBLE) AS b FROM cur WHERE rating_value BETWEEN 0 AND 10),
motives AS (SELECT DISTINCT polarity, motive FROM mentions m JOIN scored s ON s.id IS NOT DISTINCT FROM m.id)
SELECT k.polarity, k.motive, count(m.motive) AS n_surveys, avg(b) FILTER (WHERE m.motive IS NOT NULL) AS nps_with,
       avg(b) FILTER (WHERE m.motive IS NULL) AS nps_without, nps_with - nps_without AS impact
FROM motives k CROSS JOIN scored s
LEFT JOIN mentions m ON m.polarity = k.polarity AND m.motive = k.motive AND m.id IS NOT DISTINCT FROM s.id
GROUP BY k.polarity, k.motive
"""

NPS_BEFORE_AFTER_EDITS_SQL = f"""
WITH edits AS (
  SELECT *, CASE WHEN regexp_full_match(trim(revisions_history_rating_old), '-?[0-9]+') THEN TRY_CAST(trim(revisions_history_rating_old) AS BIGINT) END AS old_value,
         {_PLAIN_AT} AS rev_at
  FROM revision_history WHERE revisions_history_rating_old IS NOT NULL OR revisions_history_rating_new IS NOT NULL),
firsts AS (
  SELECT * FROM edits WHERE rev_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY satisfaction_survey_id, satisfaction_survey_datalog, "satisfaction_survey_rating_lastUpdate"
                             ORDER BY rev_at, old_value NULLS LAST) = 1),
both_scores AS (
  SELECT c.store_id, f.rev_at, c.rating_value AS later, CASE WHEN f.rev_at IS NULL THEN c.rating_value ELSE f.old_value END AS earlier
  FROM ({CURRENT_SURVEYS_SQL}) c LEFT JOIN firsts f ON c.id = f.satisfaction_survey_id AND c.datalog = f.satisfaction_survey_datalog
    AND c."rating_lastUpdate" = f."satisfaction_survey_rating_lastUpdate")
SELECT store_id, count(rev_at) AS n_edited, CAST(avg({_BALANCE.format("earlier")}) AS DOUBLE) AS nps_before,
       CAST(avg({_BALANCE.format("later")}) AS DOUBLE) AS nps_after
FROM both_scores GROUP BY store_id
"""

NPS_CHANGE_DRIVERS_SQL = f"""
WITH a AS (SELECT {_MONTH} AS month, store_id, CAST({_BALANCE.format("rating_value")} AS DOUBLE) AS b
           FROM ({CURRENT_SURVEYS_SQL}) c WHERE "rating_dateTime" IS NOT NULL AND rating_value BETWEEN 0 AND 10),
months AS (SELECT month, count(*) AS n, avg(b) AS nps, lag(month) OVER (ORDER BY month) AS former FROM a GROUP BY month),
stores AS (SELECT month, store_id, count(*) AS n, avg(b) AS nps FROM a GROUP BY month, store_id),
pairs AS (SELECT m.month, m.former, s.store_id FROM months m JOIN stores s ON s.month = m.month WHERE m.former IS NOT NULL
          UNION SELECT m.month, m.former, s.store_id FROM months m JOIN stores s ON s.month = m.former),
sides AS (SELECT p.month, p.store_id, m0.nps AS n0, m1.nps AS n1, coalesce(x.n / m0.n, 0) AS w0, coalesce(y.n / m1.n, 0) AS w1,
                 coalesce(x.nps, y.nps) AS s0, coalesce(y.nps, x.nps) AS s1
          FROM pairs p JOIN months m0 ON m0.month = p.former JOIN months m1 ON m1.month = p.month
          LEFT JOIN stores x ON x.month = p.former AND x.store_id IS NOT DISTINCT FROM p.store_id
          LEFT JOIN stores y ON y.month = p.month AND y.store_id IS NOT DISTINCT FROM p.store_id)
SELECT month, store_id, round((w0 + w1) / 2 * (s1 - s0), 6) AS score_effect, round((w1 - w0) * (s0 + s1 - n0 - n1) / 2, 6) AS mix_effect FROM sides
"""

SURVEY_REVISION_DIFF_SQL = f"""
SELECT satisfaction_survey_id AS id, "revisions_callOperator" AS "callOperator", "revisions_dateTime" AS "dateTime",
       list_filter(['comment', 'rating', 'reversed'], lambda f:
         (f = 'comment' AND revisions_history_comment_old IS DISTINCT FROM revisions_history_comment_new)
         OR (f = 'rating' AND revisions_history_rating_old IS DISTINCT FROM revisions_history_rating_new)
         OR (f = 'reversed' AND revisions_history_reversed_old IS DISTINCT FROM revisions_history_reversed_new)) AS changed,
       revisions_history_comment_old AS comment_old, revisions_history_comment_new AS comment_new,
       revisions_history_rating_old AS rating_old, revisions_history_rating_new AS rating_new,
       revisions_history_reversed_old AS reversed_old, revisions_history_reversed_new AS reversed_new
FROM ({CURRENT_REVISIONS_SQL}) r
"""
