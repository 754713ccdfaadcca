SELECT max(finished_at) FILTER (status = 'success') AS last_success_at FROM sync_runs
