"""Incremental ingestion of exports and datastore pages into keyed targets."""
