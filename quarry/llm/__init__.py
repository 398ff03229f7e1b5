"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and a ``*_job(spark, folder)`` form that
applies it to the tables of a folder. Nothing outside this package imports it.
"""
