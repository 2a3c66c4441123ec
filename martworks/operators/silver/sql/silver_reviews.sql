-- Silver reviews: the rows of reviews_tagged that pass every rule.
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
FROM reviews_tagged
WHERE dq_rule_id IS NULL
