-- Claims with their three dates read; anything but eight digits naming a real day is null.
SELECT *,
       try_strptime(regexp_extract(d_vzniku_pu, '\A[0-9]{8}\z'), '%Y%m%d')::DATE AS occurred,
       try_strptime(regexp_extract(dat_hlasenia_pu, '\A[0-9]{8}\z'), '%Y%m%d')::DATE AS reported,
       try_strptime(regexp_extract(d_revidacie, '\A[0-9]{8}\z'), '%Y%m%d')::DATE AS reviewed
FROM claim
WHERE load_dt <= $loaded_by
