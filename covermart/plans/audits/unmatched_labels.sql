-- Labels outside the lists that the rules know.
WITH unknown(field, label) AS (
    SELECT 'typ_pu_popis', typ_pu_popis FROM claim
    WHERE typ_pu_popis NOT IN (SELECT typ_pu_popis FROM claim_classes)
    UNION ALL
    SELECT 'popis', popis FROM policy_detail
    WHERE src_name = 'property_area' AND popis NOT IN (
        'Pivnica (plocha)', 'Garaz (plocha)', 'Povala (plocha)', 'Vedlajsia budova (plocha)',
        'Prizemie (plocha)', 'Podkrovie (plocha)', 'Podlazie (plocha)', 'Byt (plocha)',
        'Domacnost pivnica m2', 'Domacnost garaz m2', 'Domacnost povala m2', 'Domacnost vedl. budova m2',
        'Domacnost prizemie m2', 'Domacnost podkrovie m2', 'Domacnost podlazie m2', 'Domacnost byt m2',
        'Stavba - obývaná plocha', 'Stavba - neobývaná plocha')
    UNION ALL
    SELECT 'risk_type', risk_type FROM policy_detail
    WHERE src_name = 'travel_detail'
      AND risk_type NOT IN ('turisticke', 'rizikove sporty', 'maualna praca', 'nemanualna praca')
    UNION ALL
    SELECT 'variant', "variant" FROM policy_detail
    WHERE src_name = 'travel_detail' AND "variant" NOT IN ('Stan. Family', 'EXC. Family', 'EXCLUSIVE', 'Prémiový')
)
SELECT field, label, count(*) AS row_count FROM unknown GROUP BY ALL
