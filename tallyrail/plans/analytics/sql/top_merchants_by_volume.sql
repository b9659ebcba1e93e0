WITH {{feeds}}
SELECT row_number() OVER (ORDER BY count(*) DESC, merchant_name NULLS LAST)::INT AS rank_no,
       merchant_name, count(*) AS txn_count
FROM p JOIN merchants USING (merchant_id)
GROUP BY merchant_name
QUALIFY rank_no <= 5
