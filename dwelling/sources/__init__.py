"""Readers and writers: input tables, snapshot files, crawl manifests, JSON-lines logs."""
