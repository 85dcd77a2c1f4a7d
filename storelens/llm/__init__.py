"""Preparing text corpora for training language models.

Every module holds one operator with a general interface, and a thin ``(spark, folder)`` job
that applies it to the tables of a folder.
"""
