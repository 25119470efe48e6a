SELECT incident_id, case_number, date, block, iucr, primary_type, description, location_desc, arrest, domestic,
       beat, district, ward, community, fbi_code, x_coordinate, y_coordinate, year, updated_on, latitude,
       longitude, location
FROM {{current}}
