-- The last five ledger payments of each lease.
SELECT lease_id, rank, payment_id, date, amount, method FROM (
  SELECT lease_id, CAST(ROW_NUMBER() OVER (PARTITION BY lease_id ORDER BY date DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
         id AS payment_id, date, amount, method
  FROM payments WHERE lease_id IS NOT NULL)
WHERE rank <= 5
