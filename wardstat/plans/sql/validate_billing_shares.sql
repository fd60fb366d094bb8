-- Bills whose shares miss the total or whose payment date contradicts the bill.
WITH c AS (
    SELECT billing_id,
           CAST(insurance_covered + patient_responsibility - total_charges AS DECIMAL(15, 2)) AS difference,
           [CASE WHEN total_charges IS NOT NULL AND insurance_covered IS NOT NULL AND patient_responsibility IS NOT NULL
                      AND insurance_covered + patient_responsibility <> total_charges THEN 'share_mismatch' END,
            CASE WHEN payment_status = 'Paid' AND payment_date IS NULL THEN 'paid_without_date' END,
            CASE WHEN payment_date IS NOT NULL AND payment_status IS DISTINCT FROM 'Paid' THEN 'date_without_paid' END,
            CASE WHEN payment_date < billing_date THEN 'paid_before_billed' END] AS checks
    FROM billing
)
SELECT billing_id, difference, list_filter(checks, lambda x: x IS NOT NULL) AS reasons
FROM c WHERE len(list_filter(checks, lambda x: x IS NOT NULL)) > 0
