-- The current trees that are neither a vacant site nor a stump.
SELECT * FROM current_trees WHERE NOT <<empty_site>>
