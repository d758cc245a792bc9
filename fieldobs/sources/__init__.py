"""Readers: stored tables, agency CSV files, workbook cells, feature-service JSON and polygons."""
