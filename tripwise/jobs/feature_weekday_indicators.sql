-- Seven weekday indicators; all 0 for a null pickup.
SELECT id,
       CAST(coalesce(dayofweek(pickup_datetime) = 0, false) AS INTEGER) AS Day_Sunday,
       CAST(coalesce(dayofweek(pickup_datetime) = 1, false) AS INTEGER) AS Day_Monday,
       CAST(coalesce(dayofweek(pickup_datetime) = 2, false) AS INTEGER) AS Day_Tuesday,
       CAST(coalesce(dayofweek(pickup_datetime) = 3, false) AS INTEGER) AS Day_Wednesday,
       CAST(coalesce(dayofweek(pickup_datetime) = 4, false) AS INTEGER) AS Day_Thursday,
       CAST(coalesce(dayofweek(pickup_datetime) = 5, false) AS INTEGER) AS Day_Friday,
       CAST(coalesce(dayofweek(pickup_datetime) = 6, false) AS INTEGER) AS Day_Saturday
FROM filtered_trips
