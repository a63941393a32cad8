"""Operators that prepare text corpora and chat logs for training language models."""
