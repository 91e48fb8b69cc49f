"""Readers and writers: statement files, workbooks, API envelopes, CSV, JSON."""
