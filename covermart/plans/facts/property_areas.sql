-- Square metres per number and kind of space.
SELECT cpz,
       sum(m2) FILTER (popis = 'Pivnica (plocha)') AS pivnica_plocha,
       sum(m2) FILTER (popis = 'Garaz (plocha)') AS garaz_plocha,
       sum(m2) FILTER (popis = 'Domacnost podkrovie m2') AS domacnost_podkrovie_m2,
       sum(m2) FILTER (popis = 'Domacnost byt m2') AS domacnost_byt_m2,
       sum(m2) FILTER (popis = 'Povala (plocha)') AS povala_plocha,
       sum(m2) FILTER (popis = 'Vedlajsia budova (plocha)') AS vedl_budova_plocha,
       sum(m2) FILTER (popis = 'Domacnost garaz m2') AS domacnost_garaz_m2,
       sum(m2) FILTER (popis = 'Prizemie (plocha)') AS prizemie_plocha,
       sum(m2) FILTER (popis = 'Domacnost vedl. budova m2') AS domacnost_vedl_budova_m2,
       sum(m2) FILTER (popis = 'Domacnost prizemie m2') AS domacnost_prizemie_m2,
       sum(m2) FILTER (popis = 'Domacnost pivnica m2') AS domacnost_pivnica_m2,
       sum(m2) FILTER (popis = 'Podkrovie (plocha)') AS podkrovie_plocha,
       sum(m2) FILTER (popis = 'Podlazie (plocha)') AS podlazie_plocha,
       sum(m2) FILTER (popis = 'Domacnost povala m2') AS domacnost_povala_m2,
       sum(m2) FILTER (popis = 'Byt (plocha)') AS byt_plocha,
       sum(m2) FILTER (popis = 'Domacnost podlazie m2') AS domacnost_podlazie_m2,
       sum(m2) FILTER (popis = 'Stavba - obývaná plocha') AS dom_obyvana_m2,
       sum(m2) FILTER (popis = 'Stavba - neobývaná plocha') AS dom_neobyvana_m2
FROM policy_detail
WHERE src_name = 'property_area'
GROUP BY cpz
