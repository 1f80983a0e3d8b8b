-- Reminders with their printing date read.
SELECT *, try_strptime(regexp_extract(d_tlac_upom, '\A[0-9]{8}\z'), '%Y%m%d')::DATE AS printed
FROM reminder
WHERE load_dt <= $loaded_by
