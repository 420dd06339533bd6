-- The schedule of each update that is no delete.
SELECT id AS update_id, * EXCLUDE (origin, id) FROM position_schedules WHERE origin = 'update'
