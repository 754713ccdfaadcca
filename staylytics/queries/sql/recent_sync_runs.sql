SELECT row_number() OVER (ORDER BY started_at DESC NULLS FIRST, id)::INT AS position, id AS run_id, * EXCLUDE (id)
FROM sync_runs
QUALIFY position <= 10
