-- Four columns of the bars in a half-open range of dates.
-- uses: snapshot_bars
SELECT date, symbol, close, amount FROM snapshot_bars WHERE date >= DATE '2025-12-15' AND date < DATE '2026-02-01'
