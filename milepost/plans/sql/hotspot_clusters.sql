WITH RECURSIVE dense AS (
    SELECT [floor(latitude * 500)::INT, floor(longitude * 500)::INT] AS cell, count(*) AS pings
    FROM pings
    GROUP BY cell
    HAVING count(*) >= 20 AND count(DISTINCT truck_id) >= 2
), touching AS (
    SELECT a.cell, b.cell AS neighbour
    FROM dense a JOIN dense b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
), reached (cell, other) AS (
    SELECT cell, cell FROM dense
    UNION
    SELECT reached.cell, neighbour FROM reached JOIN touching ON touching.cell = other
)
SELECT own.cell[1] AS cell_y, own.cell[2] AS cell_x, own.pings, min(other)[1] AS cluster_y, min(other)[2] AS cluster_x,
       count(*) AS cluster_cells, sum(member.pings)::BIGINT AS cluster_pings
FROM dense own JOIN reached USING (cell) JOIN dense member ON member.cell = other
GROUP BY own.cell, own.pings
