-- Orders per installment bucket, one column per payment type.
SELECT installment_bucket, credit_card, boleto, voucher, debit_card, not_defined,
       credit_card + boleto + voucher + debit_card + not_defined AS total
FROM (
    SELECT installment_bucket,
           CAST(COALESCE(SUM(total_orders) FILTER (WHERE payment_type = 'credit_card'), 0) AS BIGINT) AS credit_card,
           CAST(COALESCE(SUM(total_orders) FILTER (WHERE payment_type = 'boleto'), 0) AS BIGINT) AS boleto,
           CAST(COALESCE(SUM(total_orders) FILTER (WHERE payment_type = 'voucher'), 0) AS BIGINT) AS voucher,
           CAST(COALESCE(SUM(total_orders) FILTER (WHERE payment_type = 'debit_card'), 0) AS BIGINT) AS debit_card,
           CAST(COALESCE(SUM(total_orders) FILTER (WHERE payment_type = 'not_defined'), 0) AS BIGINT) AS not_defined
    FROM payment_behavior
    GROUP BY installment_bucket
)
