SELECT sub_sys, load_day, * EXCLUDE (sub_sys, load_day)
FROM (SELECT *, 'state' AS kind FROM analog_state
      UNION ALL BY NAME
      SELECT *, 'event' AS kind FROM analog_event)
WHERE sub_sys = 10 AND load_day = DATE '2025-11-02'
