SELECT station_id, date, data_value, m_flag, q_flag, s_flag, obs_time, element,
       file_path AS source_file_path,
       make_timestamp(epoch_us(modified_at)) AS source_file_modification_time
FROM delivered
WHERE earliest
