"""Model training and scoring on Spark.

Weights are stored in tables with one row per matrix row: ``tensor``, ``row_no`` and ``weights``. Tensors that grow with
the data, such as embeddings, stay in the table and are joined to the samples. Only layers whose size is fixed by the
model configuration are sent to every task.
"""
