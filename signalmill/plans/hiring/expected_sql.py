"""Independent DuckDB reference queries for the expected job-market results."""

from signalmill.plans.text_sql import ASCII_SPACE

_POSTING_KEY = "source, external_id, if(external_id IS NULL, sighting_id, NULL)"
_SNAPSHOTS = "(SELECT DISTINCT * FROM job_postings)"


def _normalize_name(column: str) -> str:
    return f"""nullif(trim(regexp_replace(
        regexp_replace(lower({column}), '[[:punct:]]', '', 'g'), '[{ASCII_SPACE}]+', ' ', 'g')), '')"""


def _latest_non_null(column: str) -> str:
    return f"first({column} ORDER BY scraped_at DESC, sighting_id DESC) FILTER ({column} IS NOT NULL)"


def _skill_mentions_sql(relation: str) -> str:
    """Build SQL that counts skill mentions by checking every offset of each description containing a surface form."""
    return f"""
    SELECT sighting_id, skill_id, skill_name, count(DISTINCT place)::INT AS frequency_mentioned
    FROM (
        SELECT sighting_id, skill_id, skill_name, unnest(list_filter(range(2, length(padded)), lambda i:
            substr(padded, i, length(form)) = form
            AND NOT regexp_matches(padded[i - 1] || padded[i + length(form)], '[a-z0-9+#]'))) AS place
        FROM (SELECT sighting_id, ' ' || lower(description) || ' ' AS padded FROM {relation})
        JOIN (SELECT node_id AS skill_id, node_name AS skill_name,
                     trim(lower(unnest(list_prepend(node_name, aliases))), ' ') AS form
              FROM skill_taxonomy WHERE kind = 'skill' AND is_active) ON form <> '' AND contains(padded, form))
    GROUP BY ALL"""


CURRENT_POSTINGS = f"""
SELECT sighting_id, source, external_id, url, title, description, company.name AS company_name, job_location,
    salary_min, salary_max, salary_currency, is_active, posted_at, scraped_at,
    min(scraped_at) OVER (PARTITION BY {_POSTING_KEY}) AS first_scraped_at
FROM job_postings QUALIFY row_number() OVER (PARTITION BY {_POSTING_KEY} ORDER BY scraped_at DESC, sighting_id DESC) = 1"""

COMPANIES = f"""
SELECT * EXCLUDE (sighting_count),
    CASE WHEN employees > 5000 THEN '5000+' WHEN employees > 1000 THEN '1001-5000'
         WHEN employees > 200 THEN '201-1000' WHEN employees > 50 THEN '51-200' WHEN employees > 10 THEN '11-50'
         WHEN employees > 0 THEN '1-10' ELSE 'unknown' END AS size_band,
    sighting_count
FROM (SELECT {_normalize_name("company.name")} AS normalized_name, {_latest_non_null("company.name")} AS company_name,
             {_latest_non_null("company.website")} AS website, {_latest_non_null("company.industry")} AS industry,
             {_latest_non_null("company.employees")} AS employees, count(*) AS sighting_count
      FROM {_SNAPSHOTS} WHERE normalized_name IS NOT NULL GROUP BY normalized_name)"""

TAGS = f"""
WITH keywords (tag_type, keyword) AS (
    SELECT 'seniority',
        unnest(string_split('intern junior mid senior lead principal manager director vp executive', ' '))
    UNION ALL SELECT 'domain', unnest(['backend', 'ml', 'devops'])
    UNION ALL SELECT 'remote', unnest(['remote', 'hybrid', 'on-site', 'onsite']))
SELECT DISTINCT sighting_id, p.tag_type,
    coalesce(if(keyword LIKE 'on%site', 'on_site', keyword), 'unknown') AS tag_value
FROM (SELECT *, unnest(['seniority', 'domain', 'remote']) AS tag_type FROM ({CURRENT_POSTINGS})) p
LEFT JOIN keywords k ON k.tag_type = p.tag_type AND regexp_matches(
    lower(concat(title, ' ', if(p.tag_type = 'remote', job_location, ''))),
    '(^|[^a-z0-9])' || keyword || '($|[^a-z0-9])')"""

RUN_AUDIT = f"""
SELECT scrape_run_id, min(run_started_at) AS started_at, max(run_finished_at) AS finished_at,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    if(finished_at IS NULL, 'running', 'success') AS status, count(*) AS jobs_found,
    count(*) FILTER (visit = 1) AS jobs_new,
    count(*) FILTER (visit > 1 AND shown IS DISTINCT FROM earlier) AS jobs_updated,
    count(*) FILTER (visit > 1 AND shown IS NOT DISTINCT FROM earlier) AS jobs_skipped
FROM (SELECT *, struct_pack(title, description, job_location, salary_min, salary_max, is_active) AS shown,
             row_number() OVER history AS visit, lag(shown) OVER history AS earlier
      FROM {_SNAPSHOTS} WINDOW history AS (PARTITION BY {_POSTING_KEY} ORDER BY scraped_at, sighting_id))
WHERE scrape_run_id IS NOT NULL GROUP BY scrape_run_id"""

TAXONOMY_PATHS = """
WITH RECURSIVE below_root AS (
    SELECT node_id, node_id AS root_id, 0 AS depth, []::BIGINT[] AS ancestor_ids, node_name AS node_path
    FROM skill_taxonomy WHERE parent_id IS NULL OR parent_id NOT IN (SELECT node_id FROM skill_taxonomy)
    UNION ALL
    SELECT c.node_id, root_id, depth + 1, list_append(ancestor_ids, p.node_id), node_path || ' > ' || node_name
    FROM below_root p JOIN skill_taxonomy c ON c.parent_id = p.node_id)
SELECT node_id, root_id, depth, ancestor_ids, node_path, root_id IS NULL AS in_cycle
FROM skill_taxonomy LEFT JOIN below_root USING (node_id)"""

POSTING_SKILLS = _skill_mentions_sql(f"({CURRENT_POSTINGS})")

WEEKLY_SKILL_COUNTS = f"""
SELECT skill_id, date_trunc('week', posted_at)::DATE AS week_start, count(DISTINCT ({_POSTING_KEY})) AS job_count
FROM ({_skill_mentions_sql(_SNAPSHOTS)}) JOIN job_postings USING (sighting_id) WHERE posted_at IS NOT NULL GROUP BY ALL"""

_SKILL_DEMAND_CTE = f"""demanded AS MATERIALIZED (
    SELECT *, date_trunc('month', posted_at)::DATE AS month_start
    FROM ({POSTING_SKILLS}) JOIN ({CURRENT_POSTINGS}) USING (sighting_id) WHERE posted_at IS NOT NULL)"""

SKILL_TRENDS = f"""
WITH {_SKILL_DEMAND_CTE},
counts AS (
    SELECT skill_id, period, period_start,
        (period_start + if(period = 'weekly', INTERVAL 7 DAY, INTERVAL 1 MONTH))::DATE AS period_end,
        count(*) AS job_count, avg(salary_min)::DOUBLE AS avg_salary_min, avg(salary_max)::DOUBLE AS avg_salary_max
    FROM (SELECT *, 'weekly' AS period, date_trunc('week', posted_at)::DATE AS period_start FROM demanded
          UNION ALL SELECT *, 'monthly', month_start FROM demanded)
    GROUP BY ALL)
SELECT c.*, 100 * c.job_count / max(c.job_count) OVER (PARTITION BY c.period, c.period_start) AS demand_score,
    100 * (c.job_count - p.job_count) / p.job_count AS growth_rate
FROM counts c LEFT JOIN counts p ON (p.skill_id, p.period, p.period_end) = (c.skill_id, c.period, c.period_start)"""

CATEGORY_DEMAND = f"""
WITH RECURSIVE under (skill_id, node_id) AS (
    SELECT node_id, parent_id FROM skill_taxonomy
    UNION SELECT skill_id, parent_id FROM under JOIN skill_taxonomy USING (node_id))
SELECT node_id AS category_id, node_name AS category_name, count(DISTINCT skill_id) AS skill_count,
    count(DISTINCT sighting_id) AS posting_count, coalesce(sum(frequency_mentioned), 0)::BIGINT AS mention_count
FROM skill_taxonomy LEFT JOIN (FROM under JOIN ({POSTING_SKILLS}) USING (skill_id)) USING (node_id)
WHERE kind = 'category' GROUP BY ALL"""

RELATED_SKILLS = f"""
WITH {_SKILL_DEMAND_CTE}
SELECT a.skill_id, month_start,
    (row_number() OVER (PARTITION BY a.skill_id, month_start ORDER BY count(*) DESC, b.skill_id))::INT AS partner_rank,
    b.skill_id AS other_skill_id, count(*) AS job_count
FROM demanded a JOIN demanded b USING (sighting_id, month_start) WHERE a.skill_id <> b.skill_id
GROUP BY a.skill_id, month_start, b.skill_id QUALIFY partner_rank <= 5"""

HIRING_PROFILE = f"""
WITH {_SKILL_DEMAND_CTE},
companies AS (
    SELECT skill_id, month_start, list(name ORDER BY n DESC, name)[:5] AS leaders
    FROM (SELECT skill_id, month_start, {_normalize_name("company_name")} AS name, count(*) AS n FROM demanded GROUP BY ALL)
    WHERE name IS NOT NULL GROUP BY ALL),
countries AS (
    SELECT skill_id, month_start, sum(n)::BIGINT AS job_count,
           list(struct_pack(country, job_count := n) ORDER BY country) AS geo_distribution
    FROM (SELECT skill_id, month_start, count(*) AS n,
                 coalesce(nullif(upper(trim(regexp_extract(job_location, ',([^,]*)$', 1), ' ')), ''), 'unknown')
                     AS country
          FROM demanded GROUP BY ALL)
    GROUP BY ALL)
SELECT skill_id, month_start, job_count, coalesce(leaders, []) AS top_companies, geo_distribution
FROM countries LEFT JOIN companies USING (skill_id, month_start)"""
