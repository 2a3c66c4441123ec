-- Raw reviews with null tokens mapped to null.
SELECT CASE WHEN review_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE review_id END AS review_id,
       CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE order_id END AS order_id,
       CASE WHEN review_score IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE review_score END AS review_score,
       CASE WHEN review_comment_title IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE review_comment_title END AS review_comment_title,
       CASE WHEN review_comment_message IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE review_comment_message END AS review_comment_message,
       CASE WHEN review_creation_date IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE review_creation_date END AS review_creation_date,
       CASE WHEN review_answer_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') THEN NULL ELSE review_answer_timestamp END AS review_answer_timestamp,
       source_file_name,
       source_line
FROM raw_reviews
