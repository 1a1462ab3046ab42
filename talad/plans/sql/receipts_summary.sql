-- Receipts by market, month and payment type.
SELECT market_id, CAST(date_trunc('month', date) AS DATE) AS month, type,
       COUNT(*) AS receipts, COUNT(lease_id) AS ledger,
       CAST(SUM(amount + penalty + other_fee) AS DECIMAL(18,2)) AS gross
FROM payments
GROUP BY ALL
