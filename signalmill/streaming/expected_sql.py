"""Independent DuckDB reference SQL for the streaming result that has no batch equivalent."""

USAGE_WINDOWS_SQL = """
SELECT customer_id,
    count(DISTINCT event_id) FILTER (event_time >= TIMESTAMP '2026-01-01' - INTERVAL 30 DAY) AS usage_count_30d,
    count(DISTINCT event_id) FILTER (event_time >= TIMESTAMP '2026-01-01' - INTERVAL 60 DAY) AS usage_count_60d,
    count(DISTINCT event_id) FILTER (event_time >= TIMESTAMP '2026-01-01' - INTERVAL 90 DAY) AS usage_count_90d,
    coalesce((usage_count_60d - usage_count_30d) / nullif(usage_count_60d, 0), 0) AS usage_decline_30d_vs_60d,
    count(DISTINCT event_time::DATE) AS active_days, max(event_time) AS last_event_time
FROM usage_events WHERE customer_id IS NOT NULL AND event_time IS NOT NULL GROUP BY customer_id"""
