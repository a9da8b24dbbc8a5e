-- Parsed fields of every raw row.
SELECT source_file, line_no, rooms, halls, floor_pos, total_floors,
    CASE floor_pos WHEN '地下室' THEN 0.0 WHEN '底层' THEN 0.2 WHEN '低楼层' THEN 0.4
         WHEN '中楼层' THEN 0.6 WHEN '高楼层' THEN 0.8 WHEN '顶层' THEN 1.0 ELSE 0.5 END AS floor_ordinal,
    dir_main, dir_south, dir_north, dir_east, dir_west,
    dir_south + dir_north + dir_east + dir_west AS dir_count, build_year, district, renovation
FROM all_typed
