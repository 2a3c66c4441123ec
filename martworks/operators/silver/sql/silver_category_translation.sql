-- Silver category translations.
SELECT product_category_name, product_category_name_english
FROM category_translation_clean
