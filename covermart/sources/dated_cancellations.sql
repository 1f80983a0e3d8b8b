-- Cancellation rows with their date read and the rank of their feed, which is null for an unknown feed.
SELECT *,
       try_strptime(regexp_extract(dat_storna, '\A[0-9]{8}\z'), '%Y%m%d')::DATE AS dt_canceled,
       list_position(['motor_cancellation', 'pending_cancellation', 'policy_register'], src_name) AS feed
FROM cancellation
WHERE load_dt <= $loaded_by
