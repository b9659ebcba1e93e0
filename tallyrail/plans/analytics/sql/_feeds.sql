p AS (SELECT DISTINCT * FROM payments),
d AS (SELECT DISTINCT * FROM disputes)
