-- Per order: mean score, review count and whether any review has a message.
SELECT order_id,
       CAST(SUM(review_score) AS DOUBLE) / COUNT(review_score) AS avg_review_score,
       COUNT(*) AS review_count,
       bool_or(review_comment_message IS NOT NULL) AS has_review_comment
FROM reviews_tagged
WHERE dq_rule_id IS NULL
GROUP BY order_id
