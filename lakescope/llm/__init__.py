"""Preparation of training text: filtering, de-duplication, scoring, packing and sharding of document tables.

Each module holds one operator over a DataFrame of texts; ``queries`` applies
them to the tables of an export folder.
"""
