"""Batch jobs and reports, one package per domain.

Each package's modules operate on DataFrames, tables and topics. Its ``queries`` module runs them on
a directory of exported tables, and its ``sql`` directory contains the equivalent SQL queries.
"""
