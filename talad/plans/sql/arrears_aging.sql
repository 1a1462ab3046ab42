-- Open money per market by age of the billing month, as of January 2027.
SELECT market_id, bucket, CAST(SUM(amount - paid_amount) AS DECIMAL(18,2)) AS outstanding,
       COUNT(DISTINCT lease_id) AS leases
FROM (SELECT *, CASE
        WHEN age <= 0 THEN 'current' WHEN age = 1 THEN 'm1' WHEN age <= 3 THEN 'm2_3'
        WHEN age <= 6 THEN 'm4_6' ELSE 'm7_plus' END AS bucket
      FROM (SELECT *, (2027 - year(billing_month)) * 12 + (1 - month(billing_month)) AS age
            FROM vendor_charges WHERE amount > paid_amount))
GROUP BY market_id, bucket
