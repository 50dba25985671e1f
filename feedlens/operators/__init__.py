"""DataFrame -> DataFrame operators of the warehouse: cleaning, star schema, scoring, rollups."""
