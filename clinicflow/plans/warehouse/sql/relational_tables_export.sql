SELECT table_name, coalesce(period, 'none') AS period, count(*) AS row_count, min(id) AS min_id,
       max(id) AS max_id, sum(amount)::DECIMAL(20, 2) AS amount_total
FROM (SELECT 'invoices' AS table_name, strftime(created_at, '%Y-%m') AS period, id, amount
      FROM invoices
      UNION ALL SELECT 'appointments', strftime(slot_time, '%Y-%m'), id, NULL FROM appointments
      UNION ALL SELECT 'user_accounts', 'all', id, NULL FROM user_accounts)
GROUP BY 1, 2
