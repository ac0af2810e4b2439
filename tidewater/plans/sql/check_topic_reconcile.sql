-- needs: works_current
SELECT coalesce(a.publication_year, b.publication_year) AS publication_year, a.trend_works, b.countable_works
FROM (SELECT publication_year, CAST(sum(works) AS BIGINT) AS trend_works FROM trends GROUP BY 1) a
FULL JOIN (SELECT CAST(publication_year AS BIGINT) AS publication_year, count(*) AS countable_works
           FROM countable WHERE topic_id IS NOT NULL GROUP BY 1) b ON a.publication_year = b.publication_year
WHERE a.trend_works IS DISTINCT FROM b.countable_works
