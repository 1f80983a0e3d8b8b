-- The claim types of each class.
SELECT 'vehicle' AS class,
       unnest(['Škoda na vozidle spôsobená stretom vozidiel', 'Havária motorového vozidla', 'Stret so zverou',
               'Škoda na vozidle spôsobená padnutým-odleteným predmetom', 'Poškodenie skla',
               'Poistenie skiel']) AS typ_pu_popis
UNION ALL
SELECT 'household',
       unnest(['Živel - stavba', 'Živel - domácnosť', 'Sklo - domácnosť', 'Sklo - stavba', 'Stroj - domácnosť',
               'Škoda na nehnuteľnosti', 'Stroj - stavba', 'Odcudzenie - domácnosť'])
UNION ALL
SELECT 'life',
       unnest(['Denné odškodné EUR', 'Denné odškodné', 'Hosp. choroby/úrazu EUR', 'Zrýchlené plnenie úrazu EUR',
               'Trvalé následky'])
