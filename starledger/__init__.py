"""starledger: a Spark warehouse of repository metrics over time.

It loads landed repository listings and language payloads into a daily
snapshot history, carrying unchanged repositories forward, checks integrity
before publishing a run, and answers questions about stars, companies,
rankings and languages through DataFrame functions and SQL views.
"""
