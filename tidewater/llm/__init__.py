"""Jobs that prepare a text corpus for training language models.

Every job takes DataFrames with a document id and a text column and runs as
Spark stages whose work and memory per task stay bounded, whatever the skew.
"""
