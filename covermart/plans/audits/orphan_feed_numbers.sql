-- Feed numbers that no contract has.
SELECT src_name, cpz, count(*) AS row_count
FROM feed_numbers
ANTI JOIN normalized_numbers ON normalized = cpz
WHERE cpz IS NOT NULL
GROUP BY ALL
