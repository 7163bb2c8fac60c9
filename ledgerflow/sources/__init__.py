"""Data sources: landing folders, workbooks, JSON exports, topics and table snapshots."""
