-- Each agent with themselves and everybody they reach by following superiors, and the steps needed.
WITH RECURSIVE links AS (
    SELECT agntnum,
           CASE WHEN teamnum != agntnum AND teamnum IN (SELECT agntnum FROM agents) THEN teamnum
                WHEN partnum != agntnum AND partnum IN (SELECT agntnum FROM agents) THEN partnum
           END AS superior
    FROM agents
), paths AS (
    SELECT agntnum, agntnum AS reached, superior, 0 AS steps, [agntnum] AS seen FROM links
    UNION ALL
    SELECT p.agntnum, l.agntnum, l.superior, steps + 1, list_append(seen, l.agntnum)
    FROM paths p JOIN links l ON l.agntnum = p.superior
    WHERE NOT list_contains(seen, l.agntnum)
)
SELECT agntnum, reached, steps, superior IS NULL AS at_top FROM paths
