SELECT * FROM scd2_history_backfill
