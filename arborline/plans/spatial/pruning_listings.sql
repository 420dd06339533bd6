-- The rows of the three years' pruning layers.
SELECT segment, '20' || source_layer[8:9] || '-20' || source_layer[10:11] AS fiscal_year FROM pruning_segments
WHERE segment IS NOT NULL AND regexp_full_match(source_layer, 'pruning(1718|1819|1920)_(streets|medians)')
