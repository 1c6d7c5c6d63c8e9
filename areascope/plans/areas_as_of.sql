-- Each area's state after all deliveries.
-- uses: area_rent_profile, kmeans_assign
SELECT area_rent_profile.*, cluster FROM area_rent_profile LEFT JOIN kmeans_assign USING (postal_code)
