WITH roster AS (
    SELECT DISTINCT first_name || ' ' || last_name AS name FROM players
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
), alike AS (
    SELECT lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')) AS plain, min(name) AS sole
    FROM roster GROUP BY 1 HAVING count(*) = 1
), typed AS (
    SELECT batter AS t FROM form_posts UNION SELECT pitcher FROM form_posts
), known AS (
    SELECT t, coalesce(name, sole) AS name
    FROM typed LEFT JOIN roster ON t = name
    LEFT JOIN alike ON lower(trim(regexp_replace(t, ' +', ' ', 'g'), ' ')) = plain
    WHERE coalesce(name, sole) IS NOT NULL AND t NOT IN ('', '0')
)
SELECT 2015 AS season, b.name AS batter_name, p.name AS pitcher_name, b.name || p.name AS matchup,
       count(*) AS posts, count(*) FILTER (b.name <> batter OR p.name <> pitcher) AS corrected_posts,
       count(*) FILTER (pa NOT IN ('', '0')) AS pa,
       count(*) FILTER (ab NOT IN ('', '0')) AS ab,
       count(*) FILTER (k NOT IN ('', '0')) AS k,
       count(*) FILTER (walk NOT IN ('', '0')) AS walk,
       count(*) FILTER (iw NOT IN ('', '0')) AS iw,
       count(*) FILTER (hbp NOT IN ('', '0')) AS hbp,
       count(*) FILTER (h1b NOT IN ('', '0')) AS h1b,
       count(*) FILTER (h2b NOT IN ('', '0')) AS h2b,
       count(*) FILTER (h3b NOT IN ('', '0')) AS h3b,
       count(*) FILTER (hr NOT IN ('', '0')) AS hr
FROM form_posts JOIN known b ON batter = b.t JOIN known p ON pitcher = p.t
WHERE coalesce(pa, '') NOT IN ('', '0')
   OR coalesce(ab, '') NOT IN ('', '0')
   OR coalesce(k, '') NOT IN ('', '0')
   OR coalesce(walk, '') NOT IN ('', '0')
   OR coalesce(iw, '') NOT IN ('', '0')
   OR coalesce(hbp, '') NOT IN ('', '0')
   OR coalesce(h1b, '') NOT IN ('', '0')
   OR coalesce(h2b, '') NOT IN ('', '0')
   OR coalesce(h3b, '') NOT IN ('', '0')
   OR coalesce(hr, '') NOT IN ('', '0')
GROUP BY b.name, p.name
