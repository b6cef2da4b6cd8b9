"""Jobs for web pages, documents and their embeddings."""
