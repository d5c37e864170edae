"""DuckDB SQL equivalents of the `operations` queries."""

from smeltery.queries.cleaning_sql import AS_OF
from smeltery.queries.ingestion_sql import parse_iso_timestamp_sql
from smeltery.tables import BRONZE_TABLES, STEP_NAMES

_SECONDS = "(epoch_us(completed_at) - epoch_us(started_at)) / 1e6"

_LOG_COLUMNS = {
    "run_log": "run_id started_at completed_at status error_message",
    "step_log": """run_id step_name row_count_in row_count_out quarantined_count started_at
                   completed_at status error_message""",
    "watermark_log": "source_name last_watermark updated_at",
}

METADATA_SETUP = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, n::INTEGER AS position,
               CASE WHEN ends_with(column_name, '_at') THEN 'timestamp'
                    WHEN contains(column_name, 'count') THEN 'integer'
                    ELSE 'string' END AS kind,
               (SELECT count(*) FROM {table} WHERE '{table}' != 'step_log') AS row_count
        FROM unnest({columns.split()}) WITH ORDINALITY AS names(column_name, n)"""
    for table, columns in _LOG_COLUMNS.items()
)

WAREHOUSE_RESET = " UNION ALL ".join(
    f"""SELECT '{table.removeprefix("prior_")}' AS table_name, count(*) AS rows_before,
               0::BIGINT AS rows_after,
               (SELECT count(*)::INTEGER FROM (DESCRIBE {table})) AS column_count
        FROM {table}"""
    for table in (
        *BRONZE_TABLES,
        *_LOG_COLUMNS,
        "prior_dim_customer",
        "prior_dim_product",
        "prior_fact_orders",
    )
)

CLOSE_STALE_RUNS = f"""
WITH stale AS (FROM run_log WHERE status = 'RUNNING' AND started_at < {AS_OF} - INTERVAL 24 HOUR)
SELECT * FROM run_log ANTI JOIN stale USING (run_id)
UNION ALL
SELECT run_id, started_at,
       coalesce((SELECT max(completed_at) FROM step_log s WHERE s.run_id = stale.run_id),
                started_at),
       'FAILED', 'abandoned'
FROM stale
"""

RUN_REPORT = f"""
WITH taken AS (
    SELECT run_id, step_name, row_count_in, row_count_out, quarantined_count
    FROM step_log WHERE status = 'SUCCESS'
    QUALIFY row_number() OVER (
        PARTITION BY run_id, step_name
        ORDER BY completed_at DESC, row_count_in DESC, row_count_out DESC,
                 quarantined_count DESC) = 1
)
SELECT run_id, started_at, status, error_message, {_SECONDS} AS duration_seconds,
       count(step_name) AS steps_done,
       (SELECT count(*) FROM step_log s WHERE s.run_id = r.run_id AND s.status != 'SUCCESS')
           AS failed_attempts,
       coalesce(sum(row_count_in), 0)::BIGINT AS rows_in,
       coalesce(sum(row_count_out), 0)::BIGINT AS rows_out,
       coalesce(sum(quarantined_count), 0)::BIGINT AS quarantined
FROM run_log r LEFT JOIN taken USING (run_id)
GROUP BY r.run_id, started_at, completed_at, status, error_message
"""

RUN_RESUME_POINTS = f"""
WITH steps AS (FROM unnest({list(STEP_NAMES)}) WITH ORDINALITY AS names(step_name, n)),
done AS (SELECT DISTINCT run_id, step_name FROM step_log WHERE status = 'SUCCESS')
SELECT run_id, status, started_at,
       (SELECT count(*) FROM done JOIN steps USING (step_name) WHERE run_id = r.run_id)
           AS steps_done,
       (SELECT arg_min(step_name, n) FROM steps
        WHERE step_name NOT IN (SELECT step_name FROM done WHERE run_id = r.run_id)) AS resume_at,
       EXISTS (FROM run_log WHERE status = 'SUCCESS' AND started_at > r.started_at) AS superseded
FROM run_log r
WHERE status != 'SUCCESS'
"""

STEP_HEALTH = f"""
SELECT *
FROM (SELECT step_name, count(*) AS attempts, count(*) FILTER (status != 'SUCCESS') AS failures
      FROM step_log GROUP BY step_name)
LEFT JOIN (SELECT step_name, quantile_cont({_SECONDS}, 0.5) AS median_seconds,
                  quantile_cont({_SECONDS}, 0.95) AS p95_seconds,
                  sum(row_count_in) / nullif(sum({_SECONDS}), 0) AS rows_per_second,
                  sum(quarantined_count) / nullif(sum(row_count_in), 0) AS quarantined_share
           FROM step_log WHERE status = 'SUCCESS' GROUP BY step_name) USING (step_name)
"""

STEP_VOLUME_ALERTS = """
WITH kept AS (
    FROM step_log WHERE status = 'SUCCESS'
    QUALIFY row_number() OVER (PARTITION BY run_id, step_name
                               ORDER BY completed_at DESC, row_count_in DESC) = 1
), judged AS (
    SELECT run_id, step_name, completed_at, row_count_in,
           quantile_disc(row_count_in, 0.5) OVER recent AS baseline
    FROM kept
    WINDOW recent AS (PARTITION BY step_name ORDER BY completed_at, run_id
                      ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 5
)
SELECT *, if(2 * row_count_in < baseline, 'drop', 'jump') AS alert
FROM judged
WHERE 2 * row_count_in < baseline OR row_count_in > 2 * baseline
"""

LATEST_WATERMARKS = f"""
WITH marks AS (
    SELECT *, watermark < lag(watermark) OVER written AS set_back, row_number() OVER written AS n
    FROM (SELECT *, {parse_iso_timestamp_sql("last_watermark")} AS watermark FROM watermark_log)
    WINDOW written AS (PARTITION BY source_name ORDER BY updated_at, last_watermark)
)
SELECT source_name, last_watermark, updated_at, watermark,
       (epoch_us({AS_OF}) - epoch_us(watermark)) / 3.6e9 AS lag_hours, n AS marks,
       count(*) FILTER (set_back) OVER (PARTITION BY source_name) AS setbacks
FROM marks
QUALIFY n = max(n) OVER (PARTITION BY source_name)
"""
