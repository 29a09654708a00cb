"""Operators that prepare text corpora for language-model training.

Each module holds one operator: DataFrame in, DataFrame out, plus the job that
applies it to a corpus folder.  Nothing else in the library imports this package.
"""
