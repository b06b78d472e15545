-- uses: validated_records
SELECT name, company_id, count(*) AS freq
FROM validated_records
WHERE origin = 'export' AND name IS NOT NULL AND company_id IS NOT NULL
GROUP BY ALL
ORDER BY freq DESC, name, company_id
