"""Operators that prepare text corpora for language-model training.

Every operator takes a table of documents (one row per text, the names of
the id and text columns are arguments) and returns a DataFrame. All of them
treat a NULL text as an empty one, accept repeated rows and repeated ids,
and ignore columns they do not need.
"""
