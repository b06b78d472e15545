SELECT *, coalesce(max(updated_at) OVER (), TIMESTAMP '2023-07-01') AS next_cursor
FROM companies
WHERE updated_at IS NULL OR updated_at >= TIMESTAMP '2023-07-01'
