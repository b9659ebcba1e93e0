SELECT 'south_states' AS list_name, state_code AS first_value, state_name AS second_value
FROM states WHERE region = 'South'
UNION ALL SELECT 'state_regions', state_code, region FROM states
UNION ALL SELECT 'bank_codes', bank_name, bank_code FROM banks
UNION ALL SELECT 'discretionary_categories', category_name, NULL FROM merchant_categories
WHERE category_group = 'Discretionary'
UNION ALL SELECT DISTINCT 'card_networks', card_network, NULL FROM cards
