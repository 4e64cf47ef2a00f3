"""Structured Streaming versions of the order and stock jobs.

Landed files are read as a file stream. Cleaning is the same built-in
expressions as the batch jobs. Cleaned orders are published as the first
copies of each micro-batch and merged when read. Monthly totals and delivery
alerts keep one small row per order in hash buckets, stock alerts one per
product, and each micro-batch rewrites the buckets it touches. Late files and restarts neither lose nor
repeat an order. Daily windows use a watermark so that closed days drop out of
the state store.
"""
