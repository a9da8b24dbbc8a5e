-- Defaults and rejection reasons of valuation requests.
SELECT request_id, len(reasons) = 0 AS accepted, reasons,
    coalesce(floor_pos, '中楼层') AS floor_pos, coalesce(dir_main, '南') AS dir_main,
    coalesce(renovation, '简装') AS renovation
FROM (SELECT *, list_filter([
    CASE WHEN district IS NULL THEN 'district_missing' END,
    CASE WHEN length(district) NOT BETWEEN 2 AND 10 THEN 'district_length' END,
    CASE WHEN length(bizcircle) > 20 THEN 'bizcircle_length' END,
    CASE WHEN length(community) > 30 THEN 'community_length' END,
    CASE WHEN rooms IS NULL OR rooms NOT BETWEEN 0 AND 10 THEN 'rooms' END,
    CASE WHEN halls IS NULL OR halls NOT BETWEEN 0 AND 10 THEN 'halls' END,
    CASE WHEN area_sqm IS NULL OR NOT (area_sqm > 5 AND area_sqm <= 1000) THEN 'area' END,
    CASE WHEN total_floors IS NOT NULL AND total_floors NOT BETWEEN 1 AND 120 THEN 'total_floors' END,
    CASE WHEN build_year IS NOT NULL AND build_year NOT BETWEEN 1900 AND 2026 THEN 'build_year' END,
    CASE WHEN length(floor_pos) > 10 THEN 'floor_pos_length' END,
    CASE WHEN length(dir_main) > 4 THEN 'dir_main_length' END,
    CASE WHEN length(renovation) > 10 THEN 'renovation_length' END], lambda x: x IS NOT NULL) AS reasons
    FROM valuation_requests)
