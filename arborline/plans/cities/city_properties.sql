-- Each registered city's property names and declared size labels.
WITH usual AS (
    SELECT ['0-6', '07-12', '13-18', '19-24', '25-30', '31+'] AS d, ['01-15', '15-30', '30-45', '45-60', '60+'] AS h
)
SELECT layout.* FROM usual, LATERAL (VALUES
    ('los-angeles-city', NULL, 'species', NULL, NULL, NULL, NULL, NULL, NULL),
    ('los-angeles-county', NULL, 'SPECIES', NULL, NULL, NULL, NULL, NULL, NULL),
    ('agoura-hills', 'InventoryID', 'species', 'botanical', 'Address', 'Street', d, 'height', h),
    ('alhambra', 'Tree', 'species', 'BotanicalN', 'Address', 'Street', d, 'height', h),
    ('arcadia', 'TREE_ID', 'COM_NAME', NULL, NULL, NULL, NULL, NULL, NULL),
    ('artesia', 'INVENTORYI', 'species', 'BOTANICALN', 'ADDRESS', 'STREET', d, 'height', h),
    ('bell-gardens', 'INVENTORYI', 'species', 'BOTANICALN', 'ADDRESS', 'STREET', d, 'height', h),
    ('bellflower', 'InventoryID', 'species', 'botanical', 'Address', 'Street', d || ['---'], 'height', h || ['---']),
    ('beverly-hills', 'TREEID', 'species', 'BOTANICAL', 'ADDRESS', 'STREET', NULL,
        'HEIGHT_RAN', ['1-15', '16-30', '31-45', '46-60', '>60', '------', ''])
) AS layout(city, id_key, common_key, botanical_key, number_key, street_key, diameters, height_key, heights)
