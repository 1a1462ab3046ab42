-- Charge codes from the free-text charge type; first match wins.
SELECT id, charge_type, code, charge_code AS stored_code, COALESCE(code = charge_code, FALSE) AS agrees FROM (
  SELECT *, CASE
    WHEN charge_type LIKE '%ไฟ%' THEN 'electric'
    WHEN charge_type LIKE '%ค่าเช่า%' OR charge_type IN ('ยอดเรียกเก็บประจำเดือน', 'ยอดรวมประจำเดือน') THEN 'rent'
    WHEN charge_type LIKE '%รายปี%' THEN 'annual_fee'
    WHEN charge_type LIKE '%แรกเข้า%' THEN 'entry_fee'
    ELSE 'other' END AS code
  FROM vendor_charges)
