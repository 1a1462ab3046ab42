-- Outstanding balance per open lease, split into electricity and the rest.
SELECT l.id AS lease_id, l.market_id, l.lock_id, l.vendor_name, l.started_on, l.ended_at,
       CAST(COALESCE(SUM(c.amount), 0) AS DECIMAL(18,2)) AS charged,
       CAST(COALESCE(SUM(c.paid_amount), 0) AS DECIMAL(18,2)) AS paid,
       CAST(COALESCE(SUM(c.amount - c.paid_amount), 0) AS DECIMAL(18,2)) AS outstanding,
       CAST(COALESCE(SUM(CASE WHEN c.charge_type LIKE '%ไฟ%' THEN c.amount - c.paid_amount ELSE 0 END), 0)
            AS DECIMAL(18,2)) AS outstanding_electric,
       CAST(COALESCE(SUM(CASE WHEN c.charge_type LIKE '%ไฟ%' THEN 0 ELSE c.amount - c.paid_amount END), 0)
            AS DECIMAL(18,2)) AS outstanding_other
FROM vendor_leases l
LEFT JOIN vendor_charges c ON c.lease_id = l.id
WHERE l.ended_at IS NULL
GROUP BY l.id, l.market_id, l.lock_id, l.vendor_name, l.started_on, l.ended_at
