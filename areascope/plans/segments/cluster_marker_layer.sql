-- One marker per profiled area.
-- uses: area_rent_profile, kmeans_assign
SELECT postal_code, longitude, latitude, cluster, postal_code || coalesce(' Cluster ' || cluster, '') AS label,
       coalesce(['#ff0000', '#8000ff', '#00b5eb', '#80ffb4', '#ffb360'][cluster % 5 + 1], '#808080') AS color,
       5 AS radius, 0.7::DOUBLE AS fill_opacity
FROM area_rent_profile LEFT JOIN kmeans_assign USING (postal_code)
