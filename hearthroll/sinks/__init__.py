"""Report writers for Parquet, CSV and XLSX output."""
