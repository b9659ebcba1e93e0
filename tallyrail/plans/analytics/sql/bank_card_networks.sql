SELECT DISTINCT bank_name, card_network FROM cards JOIN banks USING (bank_id)
