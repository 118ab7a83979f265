"""DataFrame-to-DataFrame operators: chronology, tables, retrieval, reports and data quality."""
