-- Review counts per score, with and without comment.
SELECT review_score, with_comment, without_comment, with_comment + without_comment AS total_reviews
FROM (
    SELECT review_score,
           CAST(COALESCE(SUM(review_count) FILTER (WHERE has_comment), 0) AS BIGINT) AS with_comment,
           CAST(COALESCE(SUM(review_count) FILTER (WHERE NOT has_comment), 0) AS BIGINT) AS without_comment
    FROM review_score_analysis
    GROUP BY review_score
)
