"""Jobs that persist the warehouse: load landing files, validate and stage,
rebuild the star schema and marts, export monthly extracts, and the daily run
that chains them. Tables are Parquet folders below one warehouse root."""
