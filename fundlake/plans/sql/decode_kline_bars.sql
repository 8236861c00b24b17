-- Every quoted bar, typed and uncleaned.
-- uses: quote_bars
SELECT seq, pos, code, fq_type, date, open, high, low, close, volume FROM quote_bars
