-- Names of one brand at most two edits apart, found by comparing all pairs.
-- The built-in distance counts bytes, so each pair's characters are first mapped to single bytes.
-- uses: conformed_feed
WITH named AS (
    SELECT DISTINCT product_brand, product_name, lower(trim(product_name, ' ')) AS plain
    FROM conformed_feed
    WHERE product_brand != '' AND plain != ''
), paired AS (
    SELECT product_brand, one.product_name AS name_1, other.product_name AS name_2,
           one.plain AS plain_1, other.plain AS plain_2,
           array_to_string(list_distinct(string_split(one.plain || other.plain, '')), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes
    FROM named one JOIN named other USING (product_brand)
    WHERE one.product_name < other.product_name
)
SELECT product_brand, name_1, name_2,
       levenshtein(translate(plain_1, letters, bytes), translate(plain_2, letters, bytes))::INT AS distance
FROM paired
WHERE distance <= 2
