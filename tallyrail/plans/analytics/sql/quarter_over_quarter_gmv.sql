WITH {{feeds}},
quarters AS (
    SELECT merchant_id, date_trunc('quarter', transaction_ts)::DATE AS quarter_start,
           sum(amount)::DECIMAL(22, 2) AS gmv, (100 * sum(amount))::HUGEINT AS cents
    FROM p
    WHERE status = 'SUCCESS' AND merchant_id IS NOT NULL AND amount IS NOT NULL AND transaction_ts IS NOT NULL
    GROUP BY 1, 2)
SELECT this.merchant_id, this.quarter_start, this.gmv, earlier.gmv AS previous_gmv,
       CASE WHEN earlier.cents > 0 THEN
           (sign(this.cents - earlier.cents)
            * ((20000 * abs(this.cents - earlier.cents) + earlier.cents) // (2 * earlier.cents)))::BIGINT * 0.01
       END::DECIMAL(22, 2) AS growth_pct
FROM quarters this
LEFT JOIN quarters earlier
    ON earlier.merchant_id = this.merchant_id AND earlier.quarter_start + INTERVAL 3 MONTH = this.quarter_start
