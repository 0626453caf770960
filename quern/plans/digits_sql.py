"""DuckDB reference queries for the digit jobs whose results are exactly specified. k-NN uses brute-force search."""

ARRAY_FEATURES = """
SELECT image_id, len([p FOR p IN pixels IF p > 0])::INT AS ink_pixels,
       list_avg([p FOR p IN pixels IF p > 0]) / 255 AS mean_ink,
       list_position(pixels, list_max(pixels)) - 1 AS brightest_at, pixels[393:420] AS middle_row,
       pixels[1:784:29] AS diagonal, list_reverse_sort(list_distinct(pixels))[:3] AS top_levels,
       list_dot_product(pixels::DOUBLE[], list_reverse(pixels)::DOUBLE[])::BIGINT AS turn_product
FROM digit_images
"""

NEAREST_NEIGHBOURS = """
WITH images AS (SELECT image_id, split, pixels::DOUBLE[] AS point FROM digit_images),
pairs AS (
    SELECT a.image_id, b.image_id AS neighbour_id, round(pow(list_distance(a.point, b.point), 2))::BIGINT AS distance
    FROM images a JOIN images b ON a.split = 'test' AND b.split = 'train')
SELECT image_id, (row_number() OVER (PARTITION BY image_id ORDER BY distance, neighbour_id))::INT AS rank,
       neighbour_id, distance AS squared_distance
FROM pairs QUALIFY rank <= 5
"""

NEIGHBOUR_VOTES = f"""
WITH ballots AS (
    SELECT nearest.image_id, label, count(*) AS votes
    FROM ({NEAREST_NEIGHBOURS}) nearest JOIN digit_images ON digit_images.image_id = neighbour_id GROUP BY ALL)
SELECT image_id, sum(if(label >= 7, votes, -votes)) > 0 AS is_large,
       sum(if(label % 2 = 1, votes, -votes)) > 0 AS is_odd,
       first(label ORDER BY votes DESC, label) AS digit
FROM ballots GROUP BY image_id
"""
