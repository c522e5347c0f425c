"""DuckDB SQL queries for the platform health reports."""

from riskloom.plans.shared_sql import count, finite, utc

_TIMINGS = f"""(
    SELECT *, date_trunc('hour', {utc("started_at")}) AS hour_start,
        CASE WHEN isfinite(latency_s) AND latency_s >= 0 THEN latency_s END AS latency
    FROM (SELECT DISTINCT * FROM service_timings))"""

LOG_LINES = f"""(
    SELECT event_id, {utc("logged_at")} AS logged_at, container.name AS container_name,
        CASE WHEN container_name LIKE '%spark-%' THEN 'spark'
            WHEN container_name LIKE '%kafka-%' THEN 'kafka'
            WHEN container_name IN ('producer', 'model-server') THEN container_name END AS service,
        message,
        coalesce(regexp_matches(message, 'exception|error|terminated', 'i'), false) AS trouble
    FROM container_logs)"""

VARIANT_REQUEST_COUNTS = f"""
    SELECT variant, count(*) AS requests, count(error_text) AS errors,
        requests / sum(requests) OVER () AS share, avg(latency) AS mean_latency_s
    FROM {_TIMINGS} WHERE metric = 'prediction' GROUP BY variant"""

PRODUCER_DELIVERY_COUNTERS = f"""
    SELECT hour_start, {count("error_text IS NULL")} AS produced, count(error_text) AS errors,
        errors / count(*) AS error_rate,
        sum(produced) OVER (ORDER BY hour_start)::BIGINT AS produced_total,
        sum(errors) OVER (ORDER BY hour_start)::BIGINT AS errors_total
    FROM {_TIMINGS} WHERE metric = 'delivery' GROUP BY hour_start"""

LATENCY_HISTOGRAMS = f"""
    SELECT metric, variant, bucket::INT AS bucket, upper_bound,
        {count("upper_bound IS NULL OR latency <= upper_bound")} AS observations,
        sum(latency) AS latency_sum_s
    FROM (SELECT *, unnest(range(1, 16)) AS bucket, unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1,
              0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10]::DOUBLE[]) AS upper_bound
          FROM {_TIMINGS} WHERE latency IS NOT NULL)
    GROUP BY ALL"""

PROGRESS_GAUGES = f"""
    SELECT query_name, date_trunc('hour', {utc("reported_at")}) AS hour_start, count(*) AS batches,
        count(DISTINCT run_id) AS runs, sum(input_rows)::BIGINT AS input_rows,
        max(batch_duration_ms) AS max_duration_ms,
        last({finite("input_rows_per_second")} ORDER BY reported_at, progress_id)
            AS last_input_rows_per_second,
        last({finite("processed_rows_per_second")} ORDER BY reported_at, progress_id)
            AS last_processed_rows_per_second,
        last(batch_duration_ms ORDER BY reported_at, progress_id) AS last_duration_ms
    FROM (SELECT DISTINCT * FROM progress_events) GROUP BY ALL"""

CONTAINER_HEALTH = f"""
    SELECT container_name, count(*) AS lines_checked, {count("trouble")} AS trouble_lines,
        trouble_lines > 0 AS restart_needed, max(logged_at) FILTER (trouble) AS last_trouble_at,
        max(logged_at) AS last_logged_at
    FROM (FROM (SELECT DISTINCT * FROM {LOG_LINES}) WHERE container_name IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY container_name ORDER BY logged_at DESC, event_id DESC) <= 100)
    GROUP BY container_name"""

LOG_VOLUME_BY_SERVICE = f"""
    SELECT service, date_trunc('hour', logged_at) AS hour_start, count(*) AS lines,
        count(DISTINCT container_name) AS containers, {count("trouble")} AS trouble_lines
    FROM (SELECT DISTINCT * FROM {LOG_LINES}) GROUP BY ALL"""
