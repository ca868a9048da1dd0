SELECT area_numbe AS area_number, {{title_case_letters(community)}} AS community_area, population, side
FROM community_areas LEFT JOIN area_population ON area_numbe = area_number
