-- The cleaned hospital list of every snapshot.
SELECT padded(facility_id) AS hospital_id, titled(facility_name) AS hospital_name,
       titled(address) AS address, titled(city_town) AS city, titled(state) AS state,
       zip_code AS zip, titled(county_parish) AS county, telephone_number AS phone,
       hospital_type, hospital_ownership, titled(emergency_services) AS emergency_services,
       (hospital_type IN ('Acute Care Hospitals', 'Acute Care - Veterans Administration',
                          'Acute Care - Department of Defense', 'Childrens')) IS TRUE
           AS rating_eligible,
       number(hospital_overall_rating) IS NOT NULL AS has_overall_rating,
       number(hospital_overall_rating) AS hospital_overall_rating,
       snapshot_date, source_row
FROM bronze_hospitals
WHERE hospital_type IS DISTINCT FROM 'Not Available'
