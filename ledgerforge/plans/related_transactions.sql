-- Transactions of everyone on either side of a reported transaction.
-- Views: trx (transactions), str (case lines). {hint} may carry broadcast hints.
WITH reported AS (
    SELECT {hint} t.cust_id, t.target_cust_id
    FROM trx t
    LEFT SEMI JOIN str s ON s.trx_id = t.trx_id
), parties AS (
    SELECT DISTINCT cust_id AS c_id FROM reported
    UNION
    SELECT DISTINCT target_cust_id AS c_id FROM reported
)
SELECT {hint} t.*
FROM trx t
LEFT SEMI JOIN parties p ON p.c_id = t.cust_id
