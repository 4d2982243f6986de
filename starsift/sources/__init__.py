"""Readers and writers for dumps, word lists, reports, inboxes and result tables."""
