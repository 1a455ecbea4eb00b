"""Training-data preparation on Spark: text quality, privacy, de-duplication, packing, search.

Each module holds one operator over a table of documents, embeddings or conversations, and
a thin query function of ``(spark, data_dir)`` that applies it to the whole table.
"""
