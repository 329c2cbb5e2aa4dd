WITH RECURSIVE memberships AS (
    SELECT DISTINCT teamnum, agntnum FROM premium_entries
    WHERE teamnum IS NOT NULL AND agntnum IS NOT NULL
), links AS (
    SELECT a.teamnum AS one, b.teamnum AS other
    FROM memberships a JOIN memberships b USING (agntnum)
    GROUP BY ALL HAVING count(*) >= 2
), reachable (teamnum, code) AS (
    SELECT teamnum, teamnum FROM memberships
    UNION
    SELECT teamnum, other FROM reachable JOIN links ON one = code
)
SELECT teamnum, min(code) AS lineage, count(*) AS lineage_size,
       (SELECT count(*) FROM memberships m WHERE m.teamnum = r.teamnum) AS sellers
FROM reachable r
GROUP BY teamnum
