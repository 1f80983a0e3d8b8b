-- Row counts of the staged contracts, the feeds and both reconciliations.
WITH all_rows(origin, number, canceled) AS (
    SELECT 'staged', cont_acct, dt_canceled_ins FROM staged_contracts
    UNION ALL SELECT src_name, cpz, NULL FROM dated_cancellations WHERE feed IS NOT NULL
    UNION ALL SELECT 'reconciled', cont_acct, dt_canceled_ins FROM reconciled_contracts
    UNION ALL SELECT 'alternative', cont_acct, dt_canceled_ins FROM reconciled_by_normalized_feeds
    UNION ALL SELECT 'new', cont_acct, dt_canceled_ins FROM newly_cancelled_contracts
)
SELECT count(number) FILTER (origin = 'staged') AS staged_keys,
       count(*) FILTER (origin = 'staged' AND number LIKE '%-%') AS staged_dashed,
       count(number) FILTER (origin = 'motor_cancellation') AS motor_keys,
       count(*) FILTER (origin = 'motor_cancellation' AND number LIKE '%-%') AS motor_dashed,
       count(number) FILTER (origin = 'pending_cancellation') AS pending_keys,
       count(*) FILTER (origin = 'pending_cancellation' AND number LIKE '%-%') AS pending_dashed,
       count(number) FILTER (origin = 'policy_register') AS register_keys,
       count(*) FILTER (origin = 'policy_register' AND number LIKE '%-%') AS register_dashed,
       count(canceled) FILTER (origin = 'staged') AS staged_filled,
       count(*) FILTER (origin = 'staged' AND canceled IS NULL) AS staged_null,
       count(canceled) FILTER (origin = 'reconciled') AS reconciled_filled,
       count(*) FILTER (origin = 'reconciled' AND canceled IS NULL) AS reconciled_null,
       reconciled_filled - staged_filled AS rescued,
       count(canceled) FILTER (origin = 'alternative') AS alt_filled,
       alt_filled - reconciled_filled AS alt_gain,
       count(*) FILTER (origin = 'new') AS newly_cancelled
FROM all_rows
