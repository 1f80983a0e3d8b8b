-- Normalised numbers with several spellings.
SELECT normalized, count(DISTINCT cont_acct) AS spellings, count(*) AS contracts, min(cont_id) AS first_cont_id
FROM normalized_numbers
GROUP BY normalized
HAVING spellings > 1
