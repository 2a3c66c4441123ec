-- Quarantined reviews with the first failed rule.
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp,
       dq_failure_reason, dq_rule_id, CAST(localtimestamp AS TIMESTAMP) AS rejection_timestamp
FROM reviews_tagged
WHERE dq_rule_id IS NOT NULL
