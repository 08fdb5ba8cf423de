"""Writers: cataloged Parquet tables, quarantine and archives."""
