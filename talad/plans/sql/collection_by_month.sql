-- Billed, collected and open money per market and billing month.
SELECT market_id, billing_month, COUNT(*) AS charges,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS billed,
       CAST(SUM(paid_amount) AS DECIMAL(18,2)) AS collected,
       CAST(SUM(amount) - SUM(paid_amount) AS DECIMAL(18,2)) AS open_amount,
       CASE WHEN SUM(amount) <> 0 THEN CAST(SUM(paid_amount) AS DOUBLE) / CAST(SUM(amount) AS DOUBLE) END AS ratio
FROM vendor_charges
GROUP BY market_id, billing_month
