-- uses: export_text, validated_records
WITH present AS (
    SELECT unnest(['id', 'company_id', 'name']) AS column_name, count(*) AS all_rows,
        unnest([count(id), count(company_id), count(name)]) AS filled
    FROM export_text
),
valid AS (
    SELECT unnest(['id', 'company_id', 'name']) AS column_name,
        unnest([count(id), count(company_id), count(name)]) AS valid_rows
    FROM validated_records
    WHERE origin = 'export'
)
SELECT column_name, all_rows - filled AS null_rows, filled - valid_rows AS broken_rows, valid_rows
FROM present JOIN valid USING (column_name)
