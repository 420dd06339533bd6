-- What each landing does to the mirror.
WITH landings AS (
    SELECT *, sha256(coalesce(file_text, '')) AS checksum, strlen(coalesce(file_text, '')) AS size_bytes,
        list_has_any(string_split(file_path, '/'), ['', '.', '..']) AS unsafe
    FROM export_files
)
SELECT file_id, file_path, checksum, size_bytes,
    CASE WHEN unsafe THEN 'rejected'
         WHEN row_number() OVER in_turn = 1 THEN 'new'
         WHEN checksum = lag(checksum) OVER in_turn THEN 'unchanged'
         ELSE 'changed' END AS action,
    NOT unsafe AND lead(file_id) OVER in_turn IS NULL AS in_mirror
FROM landings
WINDOW in_turn AS (PARTITION BY file_path ORDER BY landed_at, file_id)
