-- uses: classified_amounts
WITH ranked AS (
    SELECT kind, if(kind = 'valid', number, NULL) AS amount,
        row_number() OVER (PARTITION BY kind ORDER BY number) AS position,
        count(*) OVER (PARTITION BY kind) AS n
    FROM classified_amounts
)
SELECT count(*) FILTER (kind = 'null') AS null_rows,
    count(*) FILTER (kind = 'outlier') AS outlier_rows,
    count(*) FILTER (kind = 'negative') AS negative_rows,
    count(*) FILTER (kind = 'valid') AS valid_rows,
    count(*) FILTER (kind = 'unparsed') AS unparsed_rows,
    count(*) FILTER (amount = 0) AS zero_rows,
    min(amount) FILTER (100 * position >= 99 * n) AS p99,
    min(amount) FILTER (1000 * position >= 999 * n) AS p999,
    max(amount) AS max_amount
FROM ranked
