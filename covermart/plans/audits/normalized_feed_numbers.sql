-- Each distinct feed number with its normalised form.
SELECT DISTINCT cpz,
       CASE WHEN strpos(cpz, '-') = 4 THEN replace(cpz, '-', '')
            WHEN strpos(cpz, '-') IN (10, 11) THEN split_part(cpz, '-', 1)
            ELSE cpz END AS normalized_cpz
FROM feed_numbers
