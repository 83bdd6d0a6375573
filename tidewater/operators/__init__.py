"""Relational operators over keyed rows, shared by batch jobs and streaming jobs.

Most take a ``scope``: extra grouping or join columns, such as a batch or
window column. An empty scope means the whole DataFrame.
"""
