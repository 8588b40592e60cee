SELECT snapshot_id, team, matches,
       labels[1] AS slot_1, labels[2] AS slot_2, labels[3] AS slot_3, labels[4] AS slot_4,
       labels[5] AS slot_5, labels[6] AS slot_6, labels[7] AS slot_7, labels[8] AS slot_8,
       labels[9] AS slot_9, labels[10] AS slot_10, labels[11] AS slot_11, labels[12] AS slot_12,
       labels[13] AS slot_13, labels[14] AS slot_14, labels[15] AS slot_15, labels[16] AS slot_16,
       labels[17] AS slot_17, labels[18] AS slot_18, labels[19] AS slot_19, labels[20] AS slot_20,
       labels[21] AS slot_21, labels[22] AS slot_22, labels[23] AS slot_23, labels[24] AS slot_24,
       labels[25] AS slot_25, labels[26] AS slot_26, labels[27] AS slot_27, labels[28] AS slot_28,
       labels[29] AS slot_29, labels[30] AS slot_30, labels[31] AS slot_31, labels[32] AS slot_32,
       labels[33] AS slot_33, labels[34] AS slot_34, labels[35] AS slot_35, labels[36] AS slot_36,
       labels[37] AS slot_37, labels[38] AS slot_38,
       if(matches > 38, array_to_string([coalesce(cell::VARCHAR, '') FOR cell IN labels[39:]], ','), NULL) AS further
FROM fetched_schedules
