SELECT side, area_number, {{title_case_words(community)}} AS community_area, population
FROM community_areas JOIN area_population ON area_numbe = area_number
