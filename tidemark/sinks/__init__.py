"""Writers: files, catalog partitions, topics, key-value and search-index layouts, upserts with a commit log."""
