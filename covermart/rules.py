"""Business codes and labels used to interpret the source data.

Labels must match the feed values exactly. Case, padding, diacritics and misspellings are all
significant, so do not normalize them; the ``unmatched_labels`` audit lists values with no match.
"""

# Warehouse codes.
INSURER_SYSTEM = 790
PERSON_SUBTYPE = 0
CUSTOMER_RELATION = 4
HOLDER_ROLE = 168
NUMBER_RELATION = 71
POLICY_TYPE = 3
ACCOUNT_TYPE = 2
SINGLE_ACCOUNT = "Y"

# Amount and date measure codes, keyed by output column.
AMOUNT_MEASURES = {
    "payment_value": 30654,
    "insurance_premium": 30655,
    "capital_value": 30656,
}
DATE_MEASURES = {"dt_first_payment": 6022, "dt_entry": 6023}
PREMIUM_MEASURE = AMOUNT_MEASURES["insurance_premium"]
CANCEL_MEASURE = 8016

# Status descriptions. Statuses pending verification are not listed as closed, so they count as open.
CANCELLED_STATUS = "Storno pojistky"
CLOSED_STATUSES = (CANCELLED_STATUS,)

# Cancellation feeds in priority order, most trusted first.
CANCELLATION_FEEDS = ("motor_cancellation", "pending_cancellation", "policy_register")

# Product taxonomy: SQL predicates on category rows, keyed by product line flag.
LINE_FLAGS = {
    "risk_life_ins": "lvl3_category = 3110",
    "invest_life_ins": "lvl3_category = 3130",
    "loan_ins": "lvl3_category = 3140",
    "reg_expenses_ins": "lvl3_category = 3120",
    "card_travel_ins": "lvl4_category = 3213",
    "travel_ins": "lvl3_category = 3210 AND lvl4_category IS NULL",
    "mtpl_ins": "lvl3_category = 3220",
    "casco_ins": "lvl3_category = 3230",
    "drivers_accident_ins": "lvl3_category = 3240",
    "household_property_ins": "lvl3_category = 3250",
    "business_risk_ins": "lvl3_category = 3270",
}
# A product code has a trait if any of its category rows, from any source system, matches the predicate.
PRODUCT_TRAITS = {
    "i_nonlife_ins": "src_syst_dsc = 'INSURANCE' AND lvl2_category = 3200",
    "leasing": "contains(lower(prod_dsc), 'leasing')",
}
# Category predicate for payment cards that include free cover.
FREE_COVER_CARD_CONDITION = "lvl4_category = 1122"

# Travel cover on payment cards: product code, placeholder contract number, service types and tier names.
CARD_PRODUCT = "301"
CARD_NUMBER = "-1"
CARD_SERVICE_TYPES = (16, 136)
FREE_TIER = "Standard"
TIER_FLAGS = {
    "travel_ins_family": ("Standard family", "Exclusive family"),
    "travel_ins_exclusive": ("Exclusive", "Exclusive family"),
}
# Ascending rank of each tier's price among the month's instalments, and whether duplicates count.
TIER_PRICE_POSITIONS = {
    "Standard": (1, False),
    "Standard family": (2, True),
    "Exclusive": (3, False),
    "Exclusive family": (4, False),
}

# Travel policies: territory, risk and variant labels, keyed by flag column.
TERRITORY_FLAGS = {"travel_ins_europe": ("Európa",)}
RISK_FLAGS = {
    "travel_ins_tourist": ("turisticke",),
    "travel_ins_risksport": ("rizikove sporty",),
    "travel_ins_manual_labor": ("maualna praca",),
    "travel_ins_nonmanual_labor": ("nemanualna praca",),
}
VARIANT_FLAGS = {
    "travel_ins_family": ("Stan. Family", "EXC. Family"),
    "travel_ins_exclusive": ("EXCLUSIVE", "EXC. Family", "Prémiový"),
}
# Travel policies lasting at least this many days count as season cover rather than a single trip.
SEASON_COVER_DAYS = 180

# Persons on policies: role labels and age thresholds.
INSURED_ROLE = "Poistený"
ASSURED_ROLE = "Life Assured"
PAYER_ROLE = "Payer"
COMPANY_SEX = "C"
CHILD_ID_LENGTH = 10
TEEN_FROM_AGE = 13
ADULT_FROM_AGE = 18
SENIOR_ABOVE_AGE = 65

# Insured properties: type codes and region names, keyed by flag column.
PROPERTY_TYPE_FLAGS = {
    f"household_property_ins_type{code}": (code,) for code in range(4)
}
REGION_FLAGS = {
    "household_property_ins_west": ("Západné Slovensko",),
    "household_property_ins_middle": ("Stredné Slovensko",),
    "household_property_ins_east": ("Východné Slovensko",),
    "household_property_ins_capital": ("Bratislavský kraj",),
}

# Insured area labels, keyed by the column that sums each one, in fact table column order.
AREA_LABELS = {
    "pivnica_plocha": "Pivnica (plocha)",
    "garaz_plocha": "Garaz (plocha)",
    "domacnost_podkrovie_m2": "Domacnost podkrovie m2",
    "domacnost_byt_m2": "Domacnost byt m2",
    "povala_plocha": "Povala (plocha)",
    "vedl_budova_plocha": "Vedlajsia budova (plocha)",
    "domacnost_garaz_m2": "Domacnost garaz m2",
    "prizemie_plocha": "Prizemie (plocha)",
    "domacnost_vedl_budova_m2": "Domacnost vedl. budova m2",
    "domacnost_prizemie_m2": "Domacnost prizemie m2",
    "domacnost_pivnica_m2": "Domacnost pivnica m2",
    "podkrovie_plocha": "Podkrovie (plocha)",
    "podlazie_plocha": "Podlazie (plocha)",
    "domacnost_povala_m2": "Domacnost povala m2",
    "byt_plocha": "Byt (plocha)",
    "domacnost_podlazie_m2": "Domacnost podlazie m2",
    "dom_obyvana_m2": "Stavba - obývaná plocha",
    "dom_neobyvana_m2": "Stavba - neobývaná plocha",
}
BUILDING_AREAS = tuple(name for name in AREA_LABELS if name.endswith("_plocha"))
HOUSEHOLD_AREAS = tuple(name for name in AREA_LABELS if name.startswith("domacnost_"))
HOUSE_AREAS = tuple(name for name in AREA_LABELS if name.startswith("dom_"))

# Claims: the outcome of a denied claim (the feed pads it to 20 characters) and the claim types by class.
DENIED_OUTCOME = "Nelikvidny          "
CLAIM_TYPE_FLAGS = {
    "i_vehicle_event_ins": (
        "Škoda na vozidle spôsobená stretom vozidiel",
        "Havária motorového vozidla",
        "Stret so zverou",
        "Škoda na vozidle spôsobená padnutým-odleteným predmetom",
        "Poškodenie skla",
        "Poistenie skiel",
    ),
    "i_household_property_event_ins": (
        "Živel - stavba",
        "Živel - domácnosť",
        "Sklo - domácnosť",
        "Sklo - stavba",
        "Stroj - domácnosť",
        "Škoda na nehnuteľnosti",
        "Stroj - stavba",
        "Odcudzenie - domácnosť",
    ),
    "i_life_event_ins": (
        "Denné odškodné EUR",
        "Denné odškodné",
        "Hosp. choroby/úrazu EUR",
        "Zrýchlené plnenie úrazu EUR",
        "Trvalé následky",
    ),
}

# Reminder types sent after a first reminder goes unpaid.
ESCALATED_REMINDERS = ("U2", "FINAL")
