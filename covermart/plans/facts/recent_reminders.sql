-- The reminders printed in the last month.
SELECT cpz, printed, (typ_upom IS NOT NULL)::INT AS reminder, coalesce(dlzne_poistne, 0) AS sum_owed
FROM dated_reminders
WHERE printed BETWEEN $month_ago + 1 AND $as_of
