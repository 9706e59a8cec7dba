-- Each region's sport with the most medal rows, for regions with a medal.
SELECT * FROM ({{dominant_sport_all_regions}}) WHERE total_medals > 0
