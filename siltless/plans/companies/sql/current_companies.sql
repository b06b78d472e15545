-- uses: company_events
SELECT company_id, name, parent_company_id, sector, territory, change_id
FROM company_events
QUALIFY step = max(step) OVER (PARTITION BY company_id) AND op <> 'd'
