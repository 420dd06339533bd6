-- The timely updates per district and UTC day.
WITH dated AS (
    SELECT *, make_timestamp(epoch_us(modified_at))::DATE AS edit_date,
        make_timestamp(epoch_us(received_at))::DATE AS arrival_date
    FROM timely_updates
)
SELECT district, edit_date, count(*) AS n_updates, count(*) FILTER (is_deleted) AS n_deletes,
    count(*) FILTER (arrival_date > edit_date) AS n_delayed
FROM dated GROUP BY district, edit_date
