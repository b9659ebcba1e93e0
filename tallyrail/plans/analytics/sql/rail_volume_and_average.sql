WITH {{feeds}},
rails AS (
    SELECT transaction_type, count(*) AS transaction_count, (100 * sum(amount))::HUGEINT AS cents,
           nullif(count(amount), 0) AS n
    FROM p GROUP BY transaction_type)
SELECT transaction_type, transaction_count,
       ((sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_amount
FROM rails
