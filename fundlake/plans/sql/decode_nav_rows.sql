-- Every NAV row, typed and uncleaned.
-- uses: nav_rows
SELECT seq, pos, code, date, nav, acc_nav FROM nav_rows
