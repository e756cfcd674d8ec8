"""Preparing text corpora for language-model training: counting, cleaning,
de-duplicating, masking, mixing and encoding documents, formatting chats,
archiving web pages and searching embeddings."""
