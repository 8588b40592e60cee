SELECT snapshot_id, team, matches,
       ratings[1] AS slot_1, ratings[2] AS slot_2, ratings[3] AS slot_3, ratings[4] AS slot_4,
       ratings[5] AS slot_5, ratings[6] AS slot_6, ratings[7] AS slot_7, ratings[8] AS slot_8,
       ratings[9] AS slot_9, ratings[10] AS slot_10, ratings[11] AS slot_11, ratings[12] AS slot_12,
       ratings[13] AS slot_13, ratings[14] AS slot_14, ratings[15] AS slot_15, ratings[16] AS slot_16,
       ratings[17] AS slot_17, ratings[18] AS slot_18, ratings[19] AS slot_19, ratings[20] AS slot_20,
       ratings[21] AS slot_21, ratings[22] AS slot_22, ratings[23] AS slot_23, ratings[24] AS slot_24,
       ratings[25] AS slot_25, ratings[26] AS slot_26, ratings[27] AS slot_27, ratings[28] AS slot_28,
       ratings[29] AS slot_29, ratings[30] AS slot_30, ratings[31] AS slot_31, ratings[32] AS slot_32,
       ratings[33] AS slot_33, ratings[34] AS slot_34, ratings[35] AS slot_35, ratings[36] AS slot_36,
       ratings[37] AS slot_37, ratings[38] AS slot_38,
       if(matches > 38, array_to_string([coalesce(cell::VARCHAR, '') FOR cell IN ratings[39:]], ','), NULL) AS further
FROM fetched_schedules
