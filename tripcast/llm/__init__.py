"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator with a general DataFrame interface;
``tripcast.llm.jobs`` applies them to a folder of tables.
"""
