"""Text operators for preparing language-model training corpora.

Each module holds one operator with its own interface over DataFrames, and a
function of (spark, folder of the Parquet tables) that applies it to a table.
"""
