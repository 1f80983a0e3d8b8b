-- Card covers and policies together.
SELECT * FROM card_facts UNION ALL BY NAME SELECT * FROM policy_facts
