"""Operators that turn a web crawl into training data for language models.

``jobs`` runs each operator on a directory of tables. Nothing else in askmill depends on this package.
"""
