-- uses: dashboard_facts
-- The facts that the dashboard reports on.
SELECT *, round(frt_seconds * 1e6) AS frt_micros FROM dashboard_facts WHERE is_support AND created_at IS NOT NULL
