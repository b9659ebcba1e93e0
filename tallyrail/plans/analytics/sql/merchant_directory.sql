SELECT merchant_id, merchant_name, category_name, category_group, bank_name
FROM merchants JOIN merchant_categories USING (category_id) JOIN banks ON bank_id = settlement_bank_id
