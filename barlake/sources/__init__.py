"""Readers and writers: the topic, the bronze landing area, silver and gold.

Every reader takes a path or connection options and an explicit schema, so
no job pays for schema inference and symbols that look like numbers stay
text.
"""
