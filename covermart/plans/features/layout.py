"""Column names and order for the published feature table."""

KEY_COLUMNS = ("month_id", "customerid")

# The 113 current-month features, in the order that downstream consumers expect.
CURRENT_FEATURES = """
    i_active_ins c_active_ins recency_start_ins day_end_ins recency_end_ins recency_canceled_ins
    recency_payout_ins c_total_ins c_canceled_total_ins i_canceled_ins
    c_household_property_west_ins c_household_property_central_ins c_household_property_east_ins
    c_household_property_capital_ins
    sum_area_household_ins max_area_household_ins sum_area_house_ins max_area_house_ins
    sum_area_ins max_area_ins
    c_claim_ins_m c_event_ins_m c_claim_denied_ins_m c_leasing_ins i_reminder_ins_m c_payout_ins_m
    sum_payout_ins_m c_vehicle_event_ins_m c_household_property_event_ins_m c_life_event_ins_m
    max_c_person_ins max_c_senior_ins max_c_child_ins max_c_small_child_ins max_c_teen_ins avg_c_person_ins
    c_domos_type_0_ins c_domos_type_1_ins c_domos_type_2_ins c_domos_type_3_ins
    c_travel_ins c_mtpl_ins c_casco_ins c_household_property_ins c_reg_expenses_ins c_card_travel_ins
    c_accident_vehicle_ins c_business_risk_ins c_risk_life_ins c_invest_life_ins
    c_closed_travel_ins c_closed_mtpl_ins c_closed_casco_ins c_closed_household_property_ins
    c_closed_reg_expenses_ins c_closed_card_travel_ins c_closed_accident_vehicle_ins
    c_closed_business_risk_ins c_closed_risk_life_ins c_closed_invest_life_ins
    c_opened_travel_ins c_opened_mtpl_ins c_opened_casco_ins c_opened_household_property_ins
    c_opened_reg_expenses_ins c_opened_card_travel_ins c_opened_accident_vehicle_ins
    c_opened_business_risk_ins c_opened_risk_life_ins c_opened_invest_life_ins
    sum_payment_year_ins sum_payment_year_life_ins sum_payment_year_nonlife_ins c_payment_year_ins c_prod_ins
    payment_travel_ins payment_mtpl_ins payment_casco_ins payment_household_property_ins
    payment_reg_expenses_ins payment_card_travel_ins payment_accident_vehicle_ins
    payment_business_risk_ins payment_risk_life_ins payment_invest_life_ins
    d_end_travel_ins d_end_mtpl_ins d_end_casco_ins d_end_reg_expenses_ins d_end_card_travel_ins
    d_end_business_risk_ins d_end_risk_life_ins d_end_invest_life_ins
    recency_travel_ins recency_mtpl_ins recency_household_property_ins
    i_pool_ins i_liability_ins sum_capital_value_ins
    c_yearly_payment_ins c_biyearly_payment_ins c_quarterly_payment_ins c_monthly_payment_ins
    avg_luggage_travel_ins sum_duration_travel_ins c_europe_travel_ins c_tourist_travel_ins
    i_risksport_travel_ins i_work_travel_ins i_family_travel_ins i_exclusive_travel_ins
    sum_owed_ins_m i_owed_ins_m
""".split()

# The remaining 26 features: the history features, then the two life role flags.
ADDITIONAL_FEATURES = """
    i_opened_ins c_opened_ins sum_payout_ins_q sum_payout_ins_y c_claim_ins_q c_claim_ins_y
    i_claim_denied_ins_q i_claim_denied_ins_y i_work_travel_ins_q i_work_travel_ins_y
    rel_change_payment_year_ins_q
    i_opened_life_ins_q i_opened_nonlife_ins_q i_opened_life_ins_y i_opened_nonlife_ins_y
    i_life_ins_q i_nonlife_ins_q i_life_ins_y i_nonlife_ins_y
    i_reminder_ins_q i_reminder_ins_y i_owed_ins_q i_owed_ins_y sum_duration_travel_ins_y
    i_key_employee_ins i_life_assured_ins
""".split()

FEATURES = [*CURRENT_FEATURES, *ADDITIONAL_FEATURES]

# Column subsets small enough to inspect: one for the current month and one for the full table.
CURRENT_SUMMARY_COLUMNS = """
    month_id customerid i_active_ins c_active_ins recency_start_ins day_end_ins recency_canceled_ins
    c_total_ins c_canceled_total_ins c_household_property_west_ins sum_area_ins c_claim_ins_m
    c_claim_denied_ins_m i_reminder_ins_m sum_payout_ins_m avg_c_person_ins c_mtpl_ins c_card_travel_ins
    c_risk_life_ins c_closed_mtpl_ins c_opened_travel_ins sum_payment_year_ins sum_payment_year_life_ins
    sum_payment_year_nonlife_ins d_end_mtpl_ins recency_travel_ins sum_capital_value_ins
    avg_luggage_travel_ins sum_duration_travel_ins sum_owed_ins_m
""".split()
SUMMARY_COLUMNS = """
    month_id customerid c_active_ins recency_start_ins recency_canceled_ins c_total_ins sum_area_ins
    c_claim_ins_m sum_payout_ins_m avg_c_person_ins c_mtpl_ins c_card_travel_ins c_opened_travel_ins
    sum_payment_year_ins sum_payment_year_life_ins sum_payment_year_nonlife_ins d_end_mtpl_ins
    sum_duration_travel_ins sum_owed_ins_m c_opened_ins sum_payout_ins_q sum_payout_ins_y c_claim_ins_y
    i_claim_denied_ins_q rel_change_payment_year_ins_q i_opened_life_ins_y i_nonlife_ins_q i_owed_ins_y
    i_key_employee_ins i_life_assured_ins
""".split()
