"""Research tables computed exactly from the stored bars, NAVs and index bars."""
