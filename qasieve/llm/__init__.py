"""Jobs that prepare text corpora for training language models.

The operators take and return DataFrames; :mod:`qasieve.llm.queries` applies them to the tables of a
folder with production parameters.
"""
