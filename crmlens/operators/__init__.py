"""DataFrame-to-DataFrame operators of the CRM engine.

Each operator takes and returns DataFrames and triggers no Spark action, so
callers can compose them and Catalyst optimises the whole plan at once.
"""
