-- uses: validated_records
WITH RECURSIVE links AS (
    SELECT DISTINCT name, company_id
    FROM validated_records
    WHERE origin = 'export' AND company_id IS NOT NULL AND name NOT IN ('', 'NULL', 'N/A')
),
reached AS (
    SELECT company_id, company_id AS origin FROM links
    UNION
    SELECT there.company_id, origin
    FROM reached JOIN links here USING (company_id) JOIN links there ON there.name = here.name
    WHERE origin < there.company_id
),
nodes AS (
    SELECT 'company_id' AS node_type, company_id AS node_value, min(origin) AS component_id
    FROM reached
    GROUP BY company_id
    UNION ALL
    SELECT 'name', name, min(origin) FROM links JOIN reached USING (company_id) GROUP BY name
)
SELECT *,
    count(*) FILTER (node_type = 'name') OVER (PARTITION BY component_id) AS name_count,
    count(*) FILTER (node_type = 'company_id') OVER (PARTITION BY component_id) AS company_count
FROM nodes
