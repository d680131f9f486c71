"""Operators that prepare documents, pages and conversations for training
language models. Nothing else in the library imports this subpackage."""
