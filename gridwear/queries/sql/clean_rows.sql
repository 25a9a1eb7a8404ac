-- The clean rows of both inputs, with all attributes.
-- Uses: fault_outcomes, clean_register
SELECT 'faults' AS origin, * FROM fault_outcomes WHERE outcome = 'kept'
UNION ALL BY NAME
SELECT 'register' AS origin, * FROM clean_register
