-- The premium table after its rebuild.
-- uses: stored_premiums
SELECT * FROM stored_premiums
