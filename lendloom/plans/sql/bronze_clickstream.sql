-- uses: split_lines
SELECT fields[1] AS customer_id, fields[2] AS snapshot_date,
       m[3] AS fe_1, m[4] AS fe_2, m[5] AS fe_3, m[6] AS fe_4, m[7] AS fe_5,
       m[8] AS fe_6, m[9] AS fe_7, m[10] AS fe_8, m[11] AS fe_9, m[12] AS fe_10,
       m[13] AS fe_11, m[14] AS fe_12, m[15] AS fe_13, m[16] AS fe_14, m[17] AS fe_15,
       m[18] AS fe_16, m[19] AS fe_17, m[20] AS fe_18, m[21] AS fe_19, m[22] AS fe_20
FROM (SELECT *, [try_cast(f AS INT) FOR f IN fields] AS m FROM split_lines)
WHERE feed = 'clickstream' AND line_no > 1
