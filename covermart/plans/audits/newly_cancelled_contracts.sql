-- Rows that are dated with normalised feeds, under a number that has no date without.
SELECT *, if(dt_canceled_ins BETWEEN $month_ago + 1 AND $as_of, 1, 0) AS in_month
FROM reconciled_by_normalized_feeds
ANTI JOIN (SELECT cont_acct FROM reconciled_contracts WHERE dt_canceled_ins IS NOT NULL) USING (cont_acct)
WHERE cont_acct IS NOT NULL AND dt_canceled_ins IS NOT NULL
