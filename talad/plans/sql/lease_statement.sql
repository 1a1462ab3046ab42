-- Billed, paid and running balance per lease and billing month.
SELECT lease_id, billing_month, market_id, billed, paid,
       CAST(SUM(billed - paid) OVER (PARTITION BY lease_id ORDER BY billing_month) AS DECIMAL(18,2)) AS balance
FROM (SELECT lease_id, billing_month, MIN(market_id) AS market_id,
             CAST(SUM(amount) AS DECIMAL(18,2)) AS billed, CAST(SUM(paid_amount) AS DECIMAL(18,2)) AS paid
      FROM vendor_charges GROUP BY lease_id, billing_month)
