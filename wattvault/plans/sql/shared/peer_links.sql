SELECT DISTINCT a.num_sign AS sign_a, b.num_sign AS sign_b
FROM parameter_members a JOIN parameter_members b USING (kks_id_param)
