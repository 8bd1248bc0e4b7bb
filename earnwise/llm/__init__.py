"""Operators that prepare text corpora, web pages, chats and vectors for training language models."""
