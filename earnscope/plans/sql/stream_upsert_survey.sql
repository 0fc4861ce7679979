SELECT row_id, message_id, * EXCLUDE (row_id, message_id, edited_at, received_at)
FROM latest_messages
UNION ALL BY NAME
FROM survey_train ANTI JOIN survey_feed USING (row_id)
