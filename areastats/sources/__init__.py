"""Readers and writers: Parquet tables, delimited text, JSON records, links of web
pages, portal catalogs and datastore pages, and stored datasets."""
