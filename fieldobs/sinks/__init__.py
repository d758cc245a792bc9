"""Writers: CSV, KML, SQL scripts and Parquet tables, each into a fresh location."""
