"""DuckDB SQL that restates queries straight from the input tables.

The tests run these over the same Parquet tables (as views named after
them) and compare with the Spark jobs. They are written independently of
the Spark code: JSON is read with DuckDB's own functions and duplicates are
removed with window filters, so agreement checks the semantics, not the code.
"""

from __future__ import annotations


def _text(path: str, doc: str = "doc") -> str:
    """Text of a JSON value; an integral floating number prints without decimals (2.0 gives 2)."""
    num = f"CAST(json_extract({doc}, '{path}') AS DOUBLE)"
    return (
        f"(CASE WHEN json_type({doc}, '{path}') = 'DOUBLE' THEN "
        f"(CASE WHEN {num} = trunc({num}) THEN CAST(CAST({num} AS BIGINT) AS VARCHAR) ELSE CAST({num} AS VARCHAR) END) "
        f"ELSE json_extract_string({doc}, '{path}') END)"
    )


def _number(path: str, doc: str = "doc") -> str:
    """A JSON number, or text that reads as a plain decimal number."""
    text = f"json_extract_string({doc}, '{path}')"
    return (
        f"(CASE WHEN json_type({doc}, '{path}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) "
        f"WHEN json_type({doc}, '{path}') = 'VARCHAR' AND regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN CAST({text} AS DOUBLE) END)"
    )


# Latest load of each file, copies once, readable array bodies only, one row per element.
RAW_ELEMENTS_CTE = """
loads AS (
    SELECT DISTINCT file_name, partition_date, json_extract, loaded_at FROM review_files
),
latest AS (
    SELECT * FROM (SELECT *, max(loaded_at) OVER (PARTITION BY file_name) AS newest FROM loads) WHERE loaded_at = newest
),
readable AS (
    SELECT partition_date, file_name, j FROM (
        SELECT partition_date, file_name, CASE WHEN json_valid(json_extract) THEN CAST(json_extract AS JSON) END AS j FROM latest
    ) WHERE j IS NOT NULL AND json_type(j) = 'ARRAY'
),
elements AS (
    SELECT partition_date, file_name,
           unnest(from_json(j, '["JSON"]')) AS doc,
           unnest(range(CAST(json_array_length(j) AS BIGINT))) AS pos
    FROM readable
)"""

# One element per review id (NULL ids one group): earliest day (NULL last), then file name, then position.
STAGED_CTE = RAW_ELEMENTS_CTE + """,
staged AS (
    SELECT partition_date, json_extract_string(doc, '$.id') AS review_id, file_name, pos, doc
    FROM elements
    QUALIFY row_number() OVER (
        PARTITION BY json_extract_string(doc, '$.id') ORDER BY partition_date NULLS LAST, file_name, pos) = 1
)"""

MART_CTE = STAGED_CTE + f""",
inputs AS (
    SELECT partition_date,
           CASE WHEN venue_known THEN {_text('$.venue.country')} END AS country_raw,
           CASE WHEN venue_known THEN {_text('$.venue.state')} END AS state_code,
           CASE WHEN venue_known THEN {_text('$.venue.city')} END AS city_name,
           CASE WHEN venue_known THEN {_text('$.venue.priceLevel')} END AS price_level,
           CASE WHEN user_known THEN {_text('$.user.type')} END AS user_type,
           {_number('$.score')} AS review_score
    FROM (
        SELECT *,
               review_id IS NOT NULL AND json_extract_string(doc, '$.venue.id') IS NOT NULL AS venue_known,
               review_id IS NOT NULL AND json_extract_string(doc, '$.user.id') IS NOT NULL AS user_known
        FROM staged
    )
),
mart AS (
    SELECT i.partition_date,
           CASE i.country_raw WHEN 'England' THEN 'GB' WHEN 'United States' THEN 'US' WHEN 'USA' THEN 'US'
                ELSE i.country_raw END AS country_code,
           i.state_code, l.state_name, l.region_name, l.division_name, i.city_name, i.price_level, i.user_type,
           CAST(count(*) AS BIGINT) AS review_count, sum(i.review_score) AS review_score_total
    FROM inputs i LEFT JOIN state_regions l ON i.state_code = l.state_code
    GROUP BY ALL
)"""

REVIEW_AGGREGATE_FULL_BUILD = "WITH " + MART_CTE + "\nSELECT * FROM mart"


def _trend(period: str, split: str | None = None, where: str = "TRUE") -> str:
    keys = "period" + (f", {split}" if split else "")
    return (
        "WITH " + MART_CTE + f"""
SELECT {keys}, CAST(sum(review_count) AS BIGINT) AS review_count, sum(review_score_total) AS review_score_total,
       sum(review_score_total) / sum(review_count) AS average_score
FROM (SELECT *, {period} AS period FROM mart WHERE partition_date IS NOT NULL AND ({where}))
GROUP BY {keys}"""
    )


TREND_BY_DAY = _trend("partition_date")
TREND_BY_WEEK = _trend("CAST(date_trunc('week', partition_date) AS DATE)")
TREND_BY_MONTH = _trend("CAST(date_trunc('month', partition_date) AS DATE)")
TREND_SPLIT_BY_REGION = _trend("CAST(date_trunc('week', partition_date) AS DATE)", "region_name")
TREND_SPLIT_BY_USER_TYPE = _trend("CAST(date_trunc('month', partition_date) AS DATE)", "user_type")
TREND_METRIC_FILTERED = _trend(
    "CAST(date_trunc('month', partition_date) AS DATE)", "division_name", "country_code = 'US' AND price_level IN ('1', '2')"
)
TRAILING_WEEKLY_TREND = _trend(
    "CAST(date_trunc('week', partition_date) AS DATE)",
    where="partition_date >= DATE '2024-07-01' - INTERVAL 181 DAY AND partition_date < DATE '2024-07-01'",
)

AVERAGE_SCORE_BY_REGION = "WITH " + MART_CTE + """
SELECT region_name, CAST(sum(review_count) AS BIGINT) AS review_count, sum(review_score_total) AS review_score_total,
       sum(review_score_total) / sum(review_count) AS average_score
FROM mart GROUP BY region_name"""

FILTER_DIMENSIONS = "WITH " + MART_CTE + """
SELECT * FROM mart WHERE country_code IN ('US', 'GB') AND (price_level = '2' OR price_level IS NULL)"""

SERVING_EXTRACT_EXPORT = "WITH " + MART_CTE + """
SELECT * FROM mart WHERE partition_date >= DATE '2024-07-01' - INTERVAL 181 DAY AND partition_date < DATE '2024-07-01'"""

STAGED_REVIEW_KEYS = "WITH " + STAGED_CTE + """
SELECT partition_date, review_id, file_name, CAST(pos AS INTEGER) AS pos FROM staged"""

UNSCORED_REVIEWS_BY_DAY = "WITH " + STAGED_CTE + f""",
scored AS (SELECT partition_date, {_number('$.score')} AS score FROM staged)
SELECT partition_date, CAST(count(*) AS BIGINT) AS reviews, CAST(count(*) - count(score) AS BIGINT) AS unscored,
       sum(score) AS score_total, sum(score) / count(*) AS average_all,
       CASE WHEN count(score) > 0 THEN sum(score) / count(score) END AS average_scored
FROM scored GROUP BY partition_date"""

CROSS_DAY_DUPLICATE_IDS = "WITH " + RAW_ELEMENTS_CTE + """,
ids AS (SELECT partition_date, json_extract_string(doc, '$.id') AS review_id FROM elements
        WHERE partition_date IS NOT NULL AND json_extract_string(doc, '$.id') IS NOT NULL)
SELECT review_id, min(partition_date) AS first_day, list_sort(list_distinct(list(partition_date))) AS days,
       CAST(count(*) AS BIGINT) AS occurrences
FROM ids GROUP BY review_id HAVING count(DISTINCT partition_date) >= 2"""

FLATTEN_JSON_ARRAY = """
WITH loads AS (SELECT DISTINCT file_name, partition_date, json_extract, loaded_at FROM review_files),
readable AS (
    SELECT * FROM (SELECT file_name, loaded_at, partition_date,
                          CASE WHEN json_valid(json_extract) THEN CAST(json_extract AS JSON) END AS j FROM loads)
    WHERE j IS NOT NULL AND json_type(j) = 'ARRAY'
)
SELECT file_name, loaded_at, partition_date, CAST(pos AS INTEGER) AS pos, json_extract_string(doc, '$.id') AS review_id
FROM (SELECT file_name, loaded_at, partition_date, unnest(from_json(j, '["JSON"]')) AS doc,
             unnest(range(CAST(json_array_length(j) AS BIGINT))) AS pos FROM readable)"""

SCAN_RAW_FILES = """
WITH loads AS (SELECT DISTINCT file_name, partition_date, json_extract, loaded_at FROM review_files),
checked AS (
    SELECT *, CASE WHEN json_valid(json_extract) AND json_type(CAST(json_extract AS JSON)) = 'ARRAY' THEN TRUE ELSE FALSE END AS body_ok
    FROM loads
),
pathed AS (
    SELECT *, regexp_extract(split_part(file_name, '/', 1), 'partition_date=(.*)$', 1) AS path_text FROM checked
)
SELECT file_name, loaded_at, partition_date,
       CASE WHEN regexp_full_match(path_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(path_text AS DATE) END AS path_date,
       body_ok,
       CASE WHEN body_ok THEN CAST(json_array_length(CAST(json_extract AS JSON)) AS BIGINT) END AS record_count,
       loaded_at = max(loaded_at) OVER (PARTITION BY file_name) AS is_latest
FROM pathed"""

DAYS_TO_RELOAD_SINCE = """
SELECT partition_date, CAST(count(DISTINCT (file_name, loaded_at)) AS BIGINT) AS new_loads,
       min(loaded_at) AS first_load, max(loaded_at) AS last_load,
       CAST(CAST(max(loaded_at) AS DATE) - partition_date AS INTEGER) AS days_late
FROM review_files
WHERE loaded_at > TIMESTAMP '2024-03-01 00:00:00' AND partition_date IS NOT NULL
GROUP BY partition_date"""

DELETE_DATE_RANGE = """
SELECT file_name, partition_date, json_extract, loaded_at FROM review_files
WHERE partition_date IS NULL OR partition_date NOT BETWEEN DATE '2024-02-10' AND DATE '2024-02-16'"""

RESOLVE_RUN_WINDOWS = """
SELECT capture_id, requested_at,
       CASE WHEN no_bounds THEN run_date WHEN ordered THEN backfill_start END AS window_start,
       CASE WHEN no_bounds THEN run_date WHEN ordered THEN backfill_end END AS window_end,
       CASE WHEN no_bounds THEN 1 WHEN ordered THEN CAST(backfill_end - backfill_start AS INTEGER) + 1 END AS day_count,
       (backfill_start IS NOT NULL OR backfill_end IS NOT NULL) AS is_backfill,
       NOT (no_bounds OR ordered) AS rejected
FROM (SELECT *, backfill_start IS NULL AND backfill_end IS NULL AS no_bounds,
             coalesce(backfill_start <= backfill_end, FALSE) AS ordered FROM fetch_runs)"""

DATE_SPINE = """
SELECT capture_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
FROM (SELECT capture_id,
             CASE WHEN backfill_start IS NULL AND backfill_end IS NULL THEN run_date ELSE backfill_start END AS lo,
             CASE WHEN backfill_start IS NULL AND backfill_end IS NULL THEN run_date ELSE backfill_end END AS hi
      FROM fetch_runs)
WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi"""

_ACCEPTED_DAYS = """
accepted AS (
    SELECT capture_id, requested_at,
           CASE WHEN backfill_start IS NULL AND backfill_end IS NULL THEN run_date ELSE backfill_start END AS lo,
           CASE WHEN backfill_start IS NULL AND backfill_end IS NULL THEN run_date ELSE backfill_end END AS hi
    FROM fetch_runs
    WHERE (backfill_start IS NULL AND backfill_end IS NULL) OR backfill_start <= backfill_end
),
days AS (
    SELECT capture_id, requested_at, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM accepted
)"""

OVERLAPPING_RUN_DAYS = "WITH " + _ACCEPTED_DAYS + """
SELECT day, CAST(count(*) AS BIGINT) AS runs, arg_max(capture_id, (requested_at, capture_id)) AS winner,
       list_sort(list(capture_id)) AS capture_ids
FROM days GROUP BY day HAVING count(*) >= 2"""

# Feed records of distinct pages, one row per element, with the strict feed day.
FEED_RECORDS_CTE = """
pages AS (
    SELECT capture_id, "offset", any_value(body) AS body FROM feed_pages GROUP BY capture_id, "offset"
),
readable AS (
    SELECT * FROM (SELECT capture_id, "offset", CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM pages)
    WHERE j IS NOT NULL AND json_type(j) = 'ARRAY'
),
records AS (
    SELECT capture_id, "offset", CAST(pos AS INTEGER) AS pos, json_extract_string(doc, '$.id') AS review_id,
           CASE WHEN json_type(doc, '$.date') = 'VARCHAR' THEN json_extract_string(doc, '$.date') END AS date_text
    FROM (SELECT capture_id, "offset", unnest(from_json(j, '["JSON"]')) AS doc,
                 unnest(range(CAST(json_array_length(j) AS BIGINT))) AS pos FROM readable)
),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,6}Z')
                    AND TRY_CAST(replace(date_text, 'Z', '') AS TIMESTAMP) IS NOT NULL
               THEN TRY_CAST(left(date_text, 10) AS DATE) END AS partition_date
    FROM records
)"""

SCAN_FEED_PAGES = "WITH " + FEED_RECORDS_CTE + """
SELECT capture_id, "offset", pos, review_id, date_text FROM records"""

CUT_FEED_AT_WINDOW = "WITH " + FEED_RECORDS_CTE + ", " + _ACCEPTED_DAYS + """,
runs AS (SELECT DISTINCT capture_id, lo, hi FROM accepted),
walk AS (
    SELECT d.*, r.lo, r.hi,
           min(CASE WHEN d.partition_date < r.lo THEN d."offset" * 100000 + d.pos END)
               OVER (PARTITION BY d.capture_id) AS stop_at
    FROM dated d JOIN runs r USING (capture_id)
    WHERE d.partition_date IS NOT NULL
)
SELECT capture_id, "offset", pos, review_id, partition_date FROM walk
WHERE partition_date BETWEEN lo AND hi AND (stop_at IS NULL OR "offset" * 100000 + pos < stop_at)"""


def _suffixed(cte: str, suffix: str) -> str:
    """The staging-and-mart CTE chain with every CTE name suffixed, so two builds fit in one query."""
    for name in ("loads", "latest", "readable", "elements", "staged", "inputs", "mart"):
        cte = cte.replace(f"{name} AS (", f"{name}{suffix} AS (").replace(f"FROM {name}\n", f"FROM {name}{suffix}\n")
        cte = cte.replace(f"FROM {name})", f"FROM {name}{suffix})").replace(f"FROM {name} ", f"FROM {name}{suffix} ")
        cte = cte.replace(f"FROM {name},", f"FROM {name}{suffix},")
    return cte


_WINDOW = "partition_date BETWEEN DATE '2024-02-10' AND DATE '2024-02-16'"
# The mart chain over raw rows of the default window only (dedup within the window).
WINDOW_MART_CTE = _suffixed(
    MART_CTE.replace("SELECT DISTINCT file_name, partition_date, json_extract, loaded_at FROM review_files",
                     f"SELECT DISTINCT file_name, partition_date, json_extract, loaded_at FROM review_files WHERE {_WINDOW}"),
    "_w",
)
WINDOW_STAGED_CTE = _suffixed(
    STAGED_CTE.replace("SELECT DISTINCT file_name, partition_date, json_extract, loaded_at FROM review_files",
                       f"SELECT DISTINCT file_name, partition_date, json_extract, loaded_at FROM review_files WHERE {_WINDOW}"),
    "_w",
)

REVIEW_AGGREGATE_WINDOW = "WITH " + WINDOW_MART_CTE + "\nSELECT * FROM mart_w"

RELOAD_MART_WINDOW = "WITH " + MART_CTE + ",\n" + WINDOW_MART_CTE + f"""
SELECT * FROM mart WHERE partition_date IS NULL OR NOT ({_WINDOW})
UNION ALL
SELECT * FROM mart_w"""

MART_APPEND_INCREMENT = "WITH " + WINDOW_MART_CTE + """
SELECT * FROM mart_w UNION ALL SELECT * FROM mart_w"""

UPSERT_STAGING_BY_KEY = "WITH " + STAGED_CTE + ",\n" + WINDOW_STAGED_CTE + """
SELECT partition_date, review_id, file_name, CAST(pos AS INTEGER) AS pos FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM staged_w w
                  WHERE w.partition_date IS NOT DISTINCT FROM s.partition_date AND w.review_id IS NOT DISTINCT FROM s.review_id)
UNION ALL
SELECT partition_date, review_id, file_name, CAST(pos AS INTEGER) AS pos FROM staged_w"""

REPLAY_DAILY_RUNS = "WITH " + RAW_ELEMENTS_CTE + """
SELECT partition_date, json_extract_string(doc, '$.id') AS review_id, file_name, CAST(pos AS INTEGER) AS pos
FROM elements WHERE partition_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY partition_date, json_extract_string(doc, '$.id') ORDER BY file_name, pos) = 1"""

STAMP_PARTITION_DATE = "WITH " + FEED_RECORDS_CTE + """
SELECT capture_id, "offset", pos, review_id, partition_date, partition_date IS NOT NULL AS parse_ok FROM dated"""

PAGE_MAX_DATE = "WITH " + FEED_RECORDS_CTE + """
SELECT r.capture_id, r."offset", CAST(json_array_length(r.j) AS BIGINT) AS record_count, max(d.partition_date) AS max_date
FROM readable r LEFT JOIN dated d ON d.capture_id = r.capture_id AND d."offset" = r."offset"
GROUP BY r.capture_id, r."offset", r.j"""

LATE_DATED_REVIEWS = "WITH " + RAW_ELEMENTS_CTE + """,
days AS (
    SELECT partition_date, file_name, CAST(pos AS INTEGER) AS pos, json_extract_string(doc, '$.id') AS review_id,
           CASE WHEN json_type(doc, '$.date') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(doc, '$.date'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T')
                THEN TRY_CAST(left(json_extract_string(doc, '$.date'), 10) AS DATE) END AS review_day
    FROM elements WHERE partition_date IS NOT NULL
)
SELECT partition_date, file_name, pos, review_id, review_day, CAST(partition_date - review_day AS INTEGER) AS day_gap
FROM days WHERE review_day IS NOT NULL AND review_day <> partition_date"""


def _flag(path: str) -> str:
    return f"(json_type(doc, '{path}') = 'BOOLEAN' AND json_extract_string(doc, '{path}') = 'true')"


FLAGGED_REVIEWS_COUNTED = "WITH " + STAGED_CTE + f""",
flags AS (SELECT partition_date, {_flag('$.deleted')} AS d, {_flag('$.user.banned')} AS b, {_flag('$.user.deleted')} AS g FROM staged)
SELECT partition_date, CAST(count(*) AS BIGINT) AS staged, CAST(count(*) FILTER (WHERE d) AS BIGINT) AS deleted_reviews,
       CAST(count(*) FILTER (WHERE b) AS BIGINT) AS banned_users, CAST(count(*) FILTER (WHERE g) AS BIGINT) AS deleted_users,
       CAST(count(*) FILTER (WHERE d OR b OR g) AS BIGINT) AS any_flag
FROM flags GROUP BY partition_date"""

COUNTRY_ALIAS_REPORT = "WITH " + MART_CTE + """
SELECT country_raw,
       CASE country_raw WHEN 'England' THEN 'GB' WHEN 'United States' THEN 'US' WHEN 'USA' THEN 'US' ELSE country_raw END AS country_code,
       CAST(count(*) AS BIGINT) AS reviews,
       coalesce(country_raw IN ('England', 'United States', 'USA'), FALSE) AS changed
FROM inputs GROUP BY country_raw"""

MART_TOTALS_RECONCILE = "WITH " + MART_CTE + """,
s AS (SELECT partition_date, count(*) AS n FROM staged GROUP BY partition_date),
m AS (SELECT partition_date, sum(review_count) AS n FROM mart GROUP BY partition_date),
days AS (SELECT partition_date FROM s UNION SELECT partition_date FROM m)
SELECT d.partition_date, CAST(coalesce(s.n, 0) AS BIGINT) AS staged_reviews, CAST(coalesce(m.n, 0) AS BIGINT) AS mart_reviews,
       CAST(coalesce(m.n, 0) - coalesce(s.n, 0) AS BIGINT) AS difference, coalesce(m.n, 0) = coalesce(s.n, 0) AS balanced
FROM days d
LEFT JOIN s ON s.partition_date IS NOT DISTINCT FROM d.partition_date
LEFT JOIN m ON m.partition_date IS NOT DISTINCT FROM d.partition_date"""

CHECK_ROW_COUNT = "WITH " + STAGED_CTE + f""",
n AS (SELECT count({_number('$.score')}) AS non_null FROM staged)
SELECT CAST(t.threshold AS BIGINT) AS threshold, CAST(n.non_null AS BIGINT) AS non_null, n.non_null > t.threshold AS passed
FROM n, (VALUES (0), (1000), (1000000)) t(threshold)"""

DOCUMENTED_DOMAIN_VIOLATIONS = "WITH " + STAGED_CTE + f""",
v AS (
    SELECT {_number('$.score')} AS score, {_text('$.user.type')} AS user_type,
           CASE {_text('$.venue.country')} WHEN 'England' THEN 'GB' WHEN 'United States' THEN 'US' WHEN 'USA' THEN 'US'
                ELSE {_text('$.venue.country')} END AS country
    FROM staged
)
SELECT 'score_range' AS rule, CAST(count(score) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE score < 1 OR score > 10) AS BIGINT) AS violations FROM v
UNION ALL
SELECT 'user_type', CAST(count(user_type) AS BIGINT),
       CAST(count(*) FILTER (WHERE user_type NOT IN ('FAN', 'CELEBRITY', 'DAVE')) AS BIGINT) FROM v
UNION ALL
SELECT 'country_code', CAST(count(country) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT regexp_full_match(country, '[A-Z]{{2}}')) AS BIGINT) FROM v"""

FEED_PAGE_GAPS = """
WITH stored AS (
    SELECT DISTINCT capture_id, "offset" FROM (SELECT capture_id, "offset" FROM feed_pages UNION ALL SELECT capture_id, "offset" FROM relayed_pages)
),
runs AS (SELECT capture_id, max("offset") AS last FROM stored GROUP BY capture_id),
wanted AS (SELECT capture_id, unnest(range(0, last, 30)) AS "offset" FROM runs),
lost AS (
    SELECT w.capture_id, w."offset", max(s."offset") FILTER (s."offset" < w."offset") AS stored_before,
           min(s."offset") FILTER (s."offset" > w."offset") AS stored_after
    FROM wanted w JOIN stored s ON w.capture_id = s.capture_id
    GROUP BY ALL HAVING NOT bool_or(s."offset" = w."offset")
)
SELECT *, count(*) OVER (PARTITION BY capture_id, stored_after) AS gap_pages FROM lost"""

STAGING_NULL_ID_REPORT = "WITH " + RAW_ELEMENTS_CTE + """,
files AS (
    SELECT partition_date, file_name, count(*) AS documents, list(CAST(pos AS INT) ORDER BY pos) AS positions
    FROM elements WHERE json_extract_string(doc, '$.id') IS NULL GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY partition_date NULLS LAST, file_name) = 1 AS holds_staged_row FROM files"""

_BY_USER_TYPE = ", ".join(
    f"count(*) FILTER (user_type = '{name}'), sum(score) FILTER (user_type = '{name}') / nullif(count(*) FILTER (user_type = '{name}'), 0)"
    for name in ("DAVE", "CELEBRITY", "FAN")
)
VENUE_SCORECARD = "WITH " + STAGED_CTE + f""",
reviews AS (
    SELECT partition_date, review_id, {_text('$.venue.id')} AS venue_id, {_text('$.venue.name')} AS venue_name,
           {_text('$.venue.city')} AS city_name, {_text('$.venue.state')} AS state_code, {_number('$.score')} AS score,
           CASE WHEN {_text('$.user.id')} IS NOT NULL THEN {_text('$.user.type')} END AS user_type
    FROM staged WHERE review_id IS NOT NULL AND {_text('$.venue.id')} IS NOT NULL
),
named AS (
    SELECT venue_id, venue_name, city_name, state_code FROM reviews
    QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY partition_date DESC NULLS LAST, review_id DESC) = 1
),
figures AS (SELECT venue_id, count(*), sum(score) / count(*), {_BY_USER_TYPE} FROM reviews GROUP BY venue_id)
SELECT n.*, f.* EXCLUDE (venue_id) FROM named n JOIN figures f ON n.venue_id = f.venue_id"""

REVIEWER_RETENTION_BY_MONTH = "WITH " + STAGED_CTE + f""",
active AS (
    SELECT DISTINCT {_text('$.user.id')} AS user_id, date_trunc('month', partition_date) AS month FROM staged
    WHERE partition_date IS NOT NULL AND {_text('$.user.id')} IS NOT NULL
),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY cohort_month)
SELECT CAST(cohort_month AS DATE), CAST(date_diff('month', cohort_month, month) AS INT), cohort_users, count(*), count(*) / max(cohort_users)
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY ALL"""
