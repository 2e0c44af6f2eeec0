SELECT sub_sys, load_day, num_sign, time, data, data::FLOAT AS transit_data,
       try_cast(data AS SMALLINT) AS archive_data
FROM discrete_event
