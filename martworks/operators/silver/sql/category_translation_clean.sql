-- Category translations: rows equal in both raw names collapsed, then both names normalised.
SELECT lower(regexp_replace(product_category_name, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g')) AS product_category_name,
       lower(regexp_replace(product_category_name_english, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g')) AS product_category_name_english,
       source_file_name,
       source_line
FROM raw_category_translation_text
QUALIFY row_number() OVER (
    PARTITION BY product_category_name, product_category_name_english
    ORDER BY source_file_name, source_line) = 1
