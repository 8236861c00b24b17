"""Pipeline jobs. Each reads landed feeds, writes to the warehouse and reports its results."""
