-- Each update with a district that arrived within a week of its edit, once.
SELECT DISTINCT * FROM tree_updates
WHERE district IS NOT NULL AND epoch_us(received_at) - epoch_us(modified_at) BETWEEN 0 AND 168 * 3600000000
