WITH RECURSIVE cells AS (
    SELECT floor(1000 * pickup_longitude)::INT AS cell_x,
        floor(1000 * pickup_latitude)::INT AS cell_y, count(*) AS pickups
    FROM lake_trips WHERE {{starts_in_city}} GROUP BY ALL
), hot AS (
    SELECT *, [cell_x, cell_y] AS cell FROM cells
    QUALIFY pickups >= 2 AND pickups >= sum(pickups) OVER () / 50000
), links AS (
    SELECT a.cell, b.cell AS other
    FROM hot AS a, range(-1, 2) AS east(dx), range(-1, 2) AS north(dy), hot AS b
    WHERE b.cell_x = a.cell_x + dx AND b.cell_y = a.cell_y + dy
), regions(cell, region) USING KEY (cell) AS (
    SELECT cell, cell FROM hot
    UNION ALL
    SELECT links.other, min(regions.region)
    FROM regions JOIN links USING (cell) JOIN recurring.regions AS known ON known.cell = links.other
    WHERE regions.region < known.region
    GROUP BY links.other
)
SELECT cell_x, cell_y, pickups, region[1] AS region_x, region[2] AS region_y,
    count(*) OVER (PARTITION BY region) AS region_cells,
    (sum(pickups) OVER (PARTITION BY region))::BIGINT AS region_pickups
FROM hot JOIN regions USING (cell)
