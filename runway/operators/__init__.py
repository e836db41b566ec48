"""Reusable DataFrame operators: column and row operators, file-order ids,
latest-version merges and graph iterations."""
