"""Operators that prepare text for training language models: quality rules, deduplication, source
mixing, tokenization, chat formatting, page extraction, language identification, URL filters and
vector search. Nothing else in the library depends on this subpackage."""
