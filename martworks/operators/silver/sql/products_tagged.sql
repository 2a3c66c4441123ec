-- Products: first row per raw product_id in file order, numbers parsed, category normalised, tagged.
SELECT *,
       CASE WHEN product_id IS NULL THEN 'DQ-PRD-001'
            WHEN product_weight_g <= 0 THEN 'DQ-PRD-002'
       END AS dq_rule_id,
       CASE WHEN product_id IS NULL THEN 'product_id must not be null'
            WHEN product_weight_g <= 0 THEN 'product_weight_g must be > 0 if present'
       END AS dq_failure_reason
FROM (
    SELECT product_id,
           product_category_name,
           CASE WHEN regexp_full_match(product_name_lenght, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(product_name_lenght AS DOUBLE)) AND TRY_CAST(product_name_lenght AS DOUBLE) = round(TRY_CAST(product_name_lenght AS DOUBLE)) THEN TRY_CAST(TRY_CAST(product_name_lenght AS DOUBLE) AS BIGINT) END AS product_name_lenght,
           CASE WHEN regexp_full_match(product_description_lenght, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(product_description_lenght AS DOUBLE)) AND TRY_CAST(product_description_lenght AS DOUBLE) = round(TRY_CAST(product_description_lenght AS DOUBLE)) THEN TRY_CAST(TRY_CAST(product_description_lenght AS DOUBLE) AS BIGINT) END AS product_description_lenght,
           CASE WHEN regexp_full_match(product_photos_qty, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(product_photos_qty AS DOUBLE)) AND TRY_CAST(product_photos_qty AS DOUBLE) = round(TRY_CAST(product_photos_qty AS DOUBLE)) THEN TRY_CAST(TRY_CAST(product_photos_qty AS DOUBLE) AS BIGINT) END AS product_photos_qty,
           CASE WHEN regexp_full_match(product_weight_g, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(product_weight_g AS DOUBLE)) THEN TRY_CAST(product_weight_g AS DOUBLE) END AS product_weight_g,
           CASE WHEN regexp_full_match(product_length_cm, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(product_length_cm AS DOUBLE)) THEN TRY_CAST(product_length_cm AS DOUBLE) END AS product_length_cm,
           CASE WHEN regexp_full_match(product_height_cm, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(product_height_cm AS DOUBLE)) THEN TRY_CAST(product_height_cm AS DOUBLE) END AS product_height_cm,
           CASE WHEN regexp_full_match(product_width_cm, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(product_width_cm AS DOUBLE)) THEN TRY_CAST(product_width_cm AS DOUBLE) END AS product_width_cm,
           source_file_name,
           source_line
    FROM (
        SELECT product_id,
               lower(regexp_replace(product_category_name, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g')) AS product_category_name,
               regexp_replace(product_name_lenght, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS product_name_lenght,
               regexp_replace(product_description_lenght, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS product_description_lenght,
               regexp_replace(product_photos_qty, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS product_photos_qty,
               regexp_replace(product_weight_g, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS product_weight_g,
               regexp_replace(product_length_cm, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS product_length_cm,
               regexp_replace(product_height_cm, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS product_height_cm,
               regexp_replace(product_width_cm, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS product_width_cm,
               source_file_name,
               source_line
        FROM raw_products_text
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_file_name, source_line) = 1
    )
)
