-- The premium table, which does not depend on how bars and NAVs are stored.
-- uses: stored_premiums
SELECT * FROM stored_premiums
