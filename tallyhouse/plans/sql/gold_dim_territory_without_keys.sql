SELECT territory_id, territory_name, country_region_code, country_name, region_group
FROM territories
