-- The pairs of reminder and cancellation once every row has arrived.
SELECT DISTINCT cpz, dt_canceled, printed, (dt_canceled - printed)::INT AS days_between
FROM dated_cancellations
JOIN dated_reminders USING (cpz)
WHERE dt_canceled - printed BETWEEN 0 AND 90
