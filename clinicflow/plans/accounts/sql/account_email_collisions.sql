SELECT id, email, folded_email, min(id) OVER alike AS first_id, count(*) OVER alike AS account_count
FROM (SELECT *, lower(trim(email, ' ')) AS folded_email FROM user_accounts)
WHERE folded_email <> ''
WINDOW alike AS (PARTITION BY folded_email)
QUALIFY account_count > 1
