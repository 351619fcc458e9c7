WITH staff AS (SELECT employee_id, regexp_extract_all(name, '[^ \t\n\v\f\r]+') AS words FROM stgEmployees)
SELECT 'employee_name' AS kind, employee_id AS record_id, nullif(array_to_string(words, ' '), '') AS display FROM staff
UNION ALL
SELECT 'employee_email', employee_id, lower(words[1] || '.' || words[-1]) || '@bank.example' FROM staff
UNION ALL
SELECT 'branch_label', branch_id, city || ' Branch ' || nullif(regexp_extract(branch_id, '[0-9]+'), '')::HUGEINT
FROM stgBranches
UNION ALL
SELECT 'account_mask', account_id,
       '****' || nullif(regexp_extract(regexp_replace(account_number, '[^0-9]', '', 'g'), '[0-9]{4}$'), '')
FROM stgAccountProducts
UNION ALL
SELECT 'card_mask', card_id,
       '****-****-****-' || nullif(regexp_extract(regexp_replace(card_number, '[^0-9]', '', 'g'), '[0-9]{4}$'), '')
FROM stgCreditCards
