-- Mean of the monthly review scores.
SELECT AVG(avg_review_score) AS average_review_score
FROM monthly_revenue
