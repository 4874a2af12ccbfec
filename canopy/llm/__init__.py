"""Operators for preparing text corpora, and the jobs that apply them to whole tables."""
