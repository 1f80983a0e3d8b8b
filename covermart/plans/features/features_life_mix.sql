-- Life and non-life cover, held or opened, now or in the stored quarter (q) and year (y).
WITH now AS (
    SELECT customerid, c_active_ins AS held,
           c_risk_life_ins + c_invest_life_ins + c_reg_expenses_ins AS held_life,
           list_sum(list_value(*COLUMNS('^c_opened_'))) AS opened,
           c_opened_risk_life_ins + c_opened_invest_life_ins + c_opened_reg_expenses_ins AS opened_life
    FROM customer_month
), q AS (
    SELECT customerid, total_c_active_ins AS held, total_c_opened_ins AS opened,
           total_c_risk_life_ins + total_c_invest_life_ins + total_c_reg_expenses_ins AS held_life,
           total_c_opened_risk_life_ins + total_c_opened_invest_life_ins + total_c_opened_reg_expenses_ins
               AS opened_life
    FROM stored_quarter
), y AS (
    SELECT customerid, total_c_active_ins AS held, total_c_opened_ins AS opened,
           total_c_risk_life_ins + total_c_invest_life_ins + total_c_reg_expenses_ins AS held_life,
           total_c_opened_risk_life_ins + total_c_opened_invest_life_ins + total_c_reg_expenses_ins
               AS opened_life
    FROM stored_year
)
SELECT customerid,
       if(now.opened_life > 0 OR q.opened_life > 0, 1, 0) AS i_opened_life_ins_q,
       if(now.opened > now.opened_life OR q.opened > q.opened_life, 1, 0) AS i_opened_nonlife_ins_q,
       if(now.opened_life > 0 OR y.opened_life > 0, 1, 0) AS i_opened_life_ins_y,
       if(now.opened > now.opened_life OR y.opened > y.opened_life, 1, 0) AS i_opened_nonlife_ins_y,
       if(now.held_life > 0 OR q.held_life > 0, 1, 0) AS i_life_ins_q,
       if(now.held > now.held_life OR q.held > q.held_life, 1, 0) AS i_nonlife_ins_q,
       if(now.held_life > 0 OR y.held_life > 0, 1, 0) AS i_life_ins_y,
       if(now.held > now.held_life OR y.held > y.held_life, 1, 0) AS i_nonlife_ins_y
FROM now
LEFT JOIN q USING (customerid)
LEFT JOIN y USING (customerid)
