-- Every combination of property, postcode row and municipality row.
SELECT cpz, house_ins_type, flg_liability, flg_pool, municipality.nazov_oblasti AS region
FROM policy_detail property
LEFT JOIN code_book postcode ON postcode.src_name = 'postcode' AND postcode.zip = region_ins_reality
LEFT JOIN code_book municipality
       ON municipality.src_name = 'municipality' AND municipality.kod_obce = postcode.code_municipality
WHERE property.src_name = 'property_detail'
