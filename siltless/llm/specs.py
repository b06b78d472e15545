"""DuckDB SQL reference implementations of selected corpus queries, independent of Spark."""

# Covers the columns of ``quality_verdicts`` up to and including ``base_failed``.
QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS five
    FROM numbered
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered_words
    FROM repeated, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered_words, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
), marked AS (
    SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]')
        AND count(DISTINCT source) OVER (PARTITION BY line) >= 5 AS is_boilerplate
    FROM lines
), rebuilt AS (
    SELECT doc_id, count(*) FILTER (is_boilerplate) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') AS rest
    FROM marked GROUP BY doc_id
)
SELECT doc_id, source, rest AS text, coalesce(removed, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(coalesce(url, ''), '://([^#]*)', 1) AS address
    FROM pages
), sites(site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), patterns AS (
    SELECT unnest([
        '^casino^', '^casinos^', '^poker^', '^bets^', '^betting^', '^jackpot^',
        '^pills^', '^viagra^', '^cialis^', '^porn^', '^xxx^', '^adult^', '^escort^',
        '^spam^', '^link^farm^', '^warez^', '^ads^', '^adserver^', '^popunder^',
        '.exe^', '.apk^', '.torrent^'
    ]) AS pattern
), judged AS (
    SELECT page_id, host, path,
        (
            SELECT arg_max([site || prefix, verdict], length(site || prefix)) FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
        ) AS by_site,
        (
            SELECT first(pattern ORDER BY length(pattern) DESC, pattern DESC) FROM patterns
            WHERE regexp_matches(
                ' ' || address || ' ', replace(replace(pattern, '.', '\.'), '^', '[^a-z0-9]'), 'i'
            )
        ) AS by_pattern
    FROM parts
)
SELECT page_id, host, path, by_site[1] AS rule,
    coalesce(by_site[2], if(by_pattern IS NULL, 'allow', 'block')) AS verdict,
    if(by_site IS NULL, by_pattern, NULL) AS pattern
FROM judged
"""
