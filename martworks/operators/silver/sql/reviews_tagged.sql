-- Reviews: first row per raw review_id in file order, score and dates parsed, comments stripped, tagged.
SELECT *,
       CASE WHEN review_id IS NULL THEN 'DQ-REV-001'
            WHEN order_id IS NULL THEN 'DQ-REV-002'
            WHEN review_score IS NULL OR review_score < 1 OR review_score > 5 THEN 'DQ-REV-003'
       END AS dq_rule_id,
       CASE WHEN review_id IS NULL THEN 'review_id must not be null'
            WHEN order_id IS NULL THEN 'order_id must not be null'
            WHEN review_score IS NULL OR review_score < 1 OR review_score > 5 THEN 'review_score must be between 1 and 5'
       END AS dq_failure_reason
FROM (
    SELECT review_id,
           order_id,
           CASE WHEN regexp_full_match(review_score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(review_score AS DOUBLE)) AND TRY_CAST(review_score AS DOUBLE) = round(TRY_CAST(review_score AS DOUBLE)) THEN TRY_CAST(TRY_CAST(review_score AS DOUBLE) AS BIGINT) END AS review_score,
           review_comment_title,
           review_comment_message,
           CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) END AS review_creation_date,
           CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(replace(review_answer_timestamp, 'T', ' ') AS TIMESTAMP) END AS review_answer_timestamp,
           source_file_name,
           source_line
    FROM (
        SELECT review_id,
               order_id,
               regexp_replace(review_score, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS review_score,
               regexp_replace(review_comment_title, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS review_comment_title,
               regexp_replace(review_comment_message, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS review_comment_message,
               regexp_replace(review_creation_date, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS review_creation_date,
               regexp_replace(review_answer_timestamp, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS review_answer_timestamp,
               source_file_name,
               source_line
        FROM raw_reviews_text
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY source_file_name, source_line) = 1
    )
)
