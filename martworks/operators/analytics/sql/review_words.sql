-- Words of review titles and messages with the scores they go with.
WITH worded AS (
    SELECT review_score, list_distinct(regexp_extract_all(
               lower(concat_ws(chr(10), review_comment_title, review_comment_message)), '[\p{L}\p{M}]+')) AS words
    FROM silver_reviews
), mean AS (
    SELECT avg(review_score) AS score FROM worded WHERE len(words) > 0
)
SELECT word, count(*) AS review_count, avg(review_score) AS avg_review_score,
       avg(review_score) - (SELECT score FROM mean) AS score_gap
FROM (SELECT review_score, unnest(words) AS word FROM worded)
GROUP BY word
