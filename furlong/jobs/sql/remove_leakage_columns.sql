SELECT column_name,
    CASE WHEN column_name IN ('race_id', 'horse_slug') THEN 'key'
         WHEN column_name IN ('final_position', 'margin') THEN 'target'
         WHEN column_name IN ('prize_money', 'position_800m', 'position_400m') THEN 'leak'
         ELSE 'other' END AS role,
    role <> 'leak' AS kept, if(kept, filled, NULL) AS non_null
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM race_training_dataset) ON COLUMNS(*)
      INTO NAME column_name VALUE filled)
