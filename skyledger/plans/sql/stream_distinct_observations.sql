SELECT DISTINCT station_id, date, element, data_value, m_flag, q_flag, s_flag, obs_time FROM weather
