SELECT *, (FROM ${last_successful_sync}) AS last_success_at, (FROM ${reservation_count}) AS reservation_count
FROM ${recent_sync_runs}
