"""Extract the main text of web pages using wrappers inferred from each host's pages.

A wrapper is a union-free regular expression over tags and text slots (Crescenzi, Mecca and
Merialdo, 2001). `markup` parses a page into such an expression, `wrappers` generalises two of them
into one, `content` selects the slots containing the article, and `hosts` runs the pipeline on Spark.
"""
