-- Review measures over the review mart.
SELECT five_star_reviews, total_reviews, (CAST(five_star_reviews AS DOUBLE) / NULLIF(CAST(total_reviews AS DOUBLE), 0)) AS five_star_review_rate
FROM (
    SELECT CAST(COALESCE(SUM(review_count) FILTER (WHERE review_score = 5), 0) AS BIGINT) AS five_star_reviews,
           CAST(COALESCE(SUM(review_count), 0) AS BIGINT) AS total_reviews
    FROM review_score_analysis
)
