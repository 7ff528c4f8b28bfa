SELECT t.trip_id, t.source_month, t.pickup_location_id, z.zone_name
FROM taxi_trips t LEFT JOIN taxi_zones z ON z.zone_id = t.pickup_location_id
