SELECT sub_sys, load_day, num_sign, time, time_normal,
       floor(epoch_us(time_normal) / 1000000)::BIGINT AS normal_seconds
FROM discrete_archive
