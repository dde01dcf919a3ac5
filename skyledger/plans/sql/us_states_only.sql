SELECT * FROM stations SEMI JOIN us_states USING (state_code)
