"""Embedding and similarity search for the assistant's context documents, large corpora and stored vectors."""
