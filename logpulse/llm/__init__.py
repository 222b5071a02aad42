"""Preparation of training text for language models: filters, de-duplication, mixing and sharding.

Each module holds one operator and the job that applies it to the tables of a
folder.  Nothing outside this subpackage depends on it.
"""
