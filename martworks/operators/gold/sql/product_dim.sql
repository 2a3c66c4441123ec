-- Products with an English category: translation, else the source name, else 'unknown'.
SELECT p.product_id, p.product_category_name, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
       COALESCE(t.product_category_name_english, p.product_category_name, 'unknown') AS product_category_name_english
FROM (SELECT * FROM products_tagged WHERE dq_rule_id IS NULL) p
LEFT JOIN category_translation_clean t
       ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name
