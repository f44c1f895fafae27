"""Preparation of text corpora for training language models.

One module per operation: scoring quality, judging urls, joining and removing
near copies, finding licences, telling languages apart, mixing, nearest
neighbours, token files, decontamination and removal of repeated passages.
Nothing else in the library imports this subpackage.
"""
