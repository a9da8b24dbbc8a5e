-- Typical home per district.
, b AS (SELECT * FROM listings WHERE city = :city),
m_rooms AS (SELECT district, rooms AS v FROM (SELECT district, rooms, count(*) n FROM b WHERE rooms IS NOT NULL GROUP BY ALL)
            QUALIFY row_number() OVER (PARTITION BY district ORDER BY n DESC, rooms) = 1),
m_halls AS (SELECT district, halls AS v FROM (SELECT district, halls, count(*) n FROM b WHERE halls IS NOT NULL GROUP BY ALL)
            QUALIFY row_number() OVER (PARTITION BY district ORDER BY n DESC, halls) = 1),
m_ren AS (SELECT district, renovation AS v FROM (SELECT district, renovation, count(*) n FROM b WHERE renovation IS NOT NULL GROUP BY ALL)
            QUALIFY row_number() OVER (PARTITION BY district ORDER BY n DESC, renovation) = 1),
m_floor AS (SELECT district, floor_pos AS v FROM (SELECT district, floor_pos, count(*) n FROM b WHERE floor_pos IS NOT NULL GROUP BY ALL)
            QUALIFY row_number() OVER (PARTITION BY district ORDER BY n DESC, floor_pos) = 1)
SELECT g.district, g.n, g.median_area, g.median_build_year, g.median_total_floors,
    r.v AS mode_rooms, h.v AS mode_halls, coalesce(e.v, '简装') AS mode_renovation, coalesce(f.v, '中楼层') AS mode_floor_pos
FROM (SELECT district, count(*) AS n, round(quantile_cont(area_sqm, 0.5), 1) AS median_area,
        round(quantile_cont(build_year, 0.5), 1) AS median_build_year,
        round(quantile_cont(total_floors, 0.5), 1) AS median_total_floors
      FROM b GROUP BY district) g
LEFT JOIN m_rooms r USING (district) LEFT JOIN m_halls h USING (district)
LEFT JOIN m_ren e USING (district) LEFT JOIN m_floor f USING (district)
