-- The bars that the replay adds or changes, and in which columns. It removes none and touches no other table.
-- uses: snapshot_bars, replay_staged_batches
SELECT * FROM (
    SELECT 'etf_daily' AS table_name, date, symbol, if(is_stored IS NULL, 'added', 'changed') AS change,
        if(is_stored IS NULL, NULL, concat_ws(',',
            if(was.open IS DISTINCT FROM now.open, 'open', NULL),
            if(was.high IS DISTINCT FROM now.high, 'high', NULL),
            if(was.low IS DISTINCT FROM now.low, 'low', NULL),
            if(was.close IS DISTINCT FROM now.close, 'close', NULL),
            if(was.volume IS DISTINCT FROM now.volume, 'volume', NULL),
            if(was.amount IS DISTINCT FROM now.amount, 'amount', NULL),
            if(was.preclose IS DISTINCT FROM now.preclose, 'preclose', NULL),
            if(was.pct_chg IS DISTINCT FROM now.pct_chg, 'pct_chg', NULL),
            if(was.is_st IS DISTINCT FROM now.is_st, 'is_st', NULL),
            if(was.limit_up IS DISTINCT FROM now.limit_up, 'limit_up', NULL),
            if(was.limit_down IS DISTINCT FROM now.limit_down, 'limit_down', NULL)
        )) AS changed_columns
    FROM replay_staged_batches AS now
    LEFT JOIN (SELECT *, true AS is_stored FROM snapshot_bars) AS was USING (date, symbol)
)
WHERE changed_columns IS DISTINCT FROM ''
